"""Generate labelled training data for secret detection from an unreviewed corpus.

Corpus candidates are weakly labelled by rule: those inside a finding are secrets, while numbers and email addresses
are not. To cover cases the rules miss, synthetic keys, passwords and hard negatives are inserted into snippets
of the same corpus. Manually reviewed findings can supplement or replace the result.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallygate.llm.character_network import SecretCandidate
from tallygate.llm.corpus import map_batches, iter_text_chunks
from tallygate.llm.learning import sample
from tallygate.llm.secret_scan import has_credential_cue, find_candidates
from tallygate.session import materialize

_BASE62 = string.ascii_letters + string.digits
# Alphabets and well-known prefixes of machine-generated keys.
KEY_ALPHABETS = (
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789abcdef",
    "0123456789ABCDEF",
)
KEY_PREFIXES = (
    "AIza",
    "ASIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Text that commonly precedes a key, a non-secret value, or either.
KEY_CUES = (
    "Authorization: Bearer ",
    "the key is ",
    "auth=",
    "credential: ",
    "pwd=",
    "--key ",
    "SESSION_KEY=",
)
HARMLESS_CUES = (
    "version ",
    "id=",
    "order ",
    "see https:",
    "file: ",
    "import ",
    "date: ",
    "call ",
    "name=",
    "@",
)
NEUTRAL_CUES = ("", "", "", "", '"', "(", "= ", ": ", "\n")
# Cues for credentials of any format, with their closing suffixes. Prose cues also precede ordinary words.
PROSE_CUES = ("the key is ", "key: ", "the secret is ", "the password is ", "token is ")
PASSWORD_CONTEXTS = (
    *(
        (cue, "")
        for cue in (
            *KEY_CUES,
            "pwd: ",
            "DB_PASS=",
            "password=",
            "Password: ",
            "--password ",
            "api_key=",
        )
    ),
    ('"password": "', '"'),
    ("passwd = '", "'"),
    ("postgres://{}:", "@{}.net"),
    ("https://{}:", "@{}.com"),
)
PLACEHOLDERS = ("********", "<hidden>", "[REDACTED]")
# Words that describe a setting instead of giving its value. In URL userinfo, they would be the actual password.
STATUS_WORDS = ("required", "optional", "missing", "undefined", "disabled")
# Common words in source code identifiers and paths.
IDENTIFIER_WORDS = (
    "account add application buffer build cache client config connection content create data default docs element "
    "error event factory file format get handler http image index item java json library list load manager max "
    "message model name node object page parse python query read release report request response result script "
    "server service set size source stream string system table test text time type update user util value window xml"
).split()

_SCHEMA = "before string, value string, after string, secret boolean"
_SNIPPET_CHARS = 160


def label_findings(
    docs: DataFrame, synthetic_per_class: int = 3000, corpus_per_class: int = 1000
) -> DataFrame:
    """Build `(before, value, after, secret)` training rows for `train_detector`.

    Scans all texts, samples at most `corpus_per_class` rule-labelled candidates per class by hash, and adds
    `synthetic_per_class` synthetic examples per class. An empty corpus yields only synthetic examples.
    """
    texts = docs.selectExpr("make_valid_utf8(text) AS text")
    rule_labelled = materialize(map_batches(texts, _label_by_rule, _SCHEMA).distinct())
    start_expr = (
        f"1 + pmod(hash(text), greatest(length(text) - {_SNIPPET_CHARS}, 0) + 1)"
    )
    all_snippets = texts.selectExpr(
        f"substring(text, {start_expr}, {_SNIPPET_CHARS}) AS snippet"
    )
    snippets = [
        row.snippet or "" for row in sample(all_snippets, synthetic_per_class).collect()
    ] or [""]
    rng = random.Random(0)
    synthetic_rows = [
        _generate_example(rng, rng.choice(snippets), is_secret)
        for is_secret in (True, False)
        for _ in range(synthetic_per_class)
    ]
    return (
        docs.sparkSession.createDataFrame(
            pa.table(list(map(list, zip(*synthetic_rows))), names=rule_labelled.columns)
        )
        .union(sample(rule_labelled.filter("secret"), corpus_per_class))
        .union(sample(rule_labelled.filter("NOT secret"), corpus_per_class))
    )


def _label_by_rule(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for _, texts in iter_text_chunks(batches):
        labelled = [
            (*candidate, covered_by_rule)
            for _, _, candidates in find_candidates(texts)
            for _, candidate, covered_by_rule in candidates
            if covered_by_rule
            or (_is_number_or_address(candidate) and not has_credential_cue(candidate))
        ]
        if labelled:
            yield list(zip(*labelled))


def _is_number_or_address(candidate: SecretCandidate) -> bool:
    adjacent_to_at_sign = candidate.before.endswith("@") or candidate.after.startswith(
        "@"
    )
    return (adjacent_to_at_sign and "." in candidate.value) or not re.search(
        "[A-Za-z]", candidate.value
    )


def _generate_example(
    rng: random.Random, snippet: str, is_secret: bool
) -> tuple[str, str, str, bool]:
    """Generate a synthetic example at a random word boundary in `snippet`."""
    words = snippet.split(" ")
    insert_idx = rng.choice(
        [0, len(words), *(rng.randint(0, len(words)) for _ in range(8))]
    )
    cue = rng.choice(
        NEUTRAL_CUES if rng.random() < 0.7 else KEY_CUES if is_secret else HARMLESS_CUES
    )
    corpus_words = re.findall("[a-z]{3,}", snippet)
    value = _key(rng) if is_secret else _generate_hard_negative(rng, corpus_words)
    suffix = rng.choice(["", "", "", ".", ",", '"', ")", ";", "\n"])
    if rng.random() < 0.3:
        cue, value, cue_suffix = _generate_cued_value(rng, corpus_words, is_secret)
        suffix = cue_suffix + suffix
    return (
        " ".join([*words[:insert_idx], cue]),
        value,
        " ".join([suffix, *words[insert_idx:]]),
        is_secret,
    )


def _generate_cued_value(
    rng: random.Random, corpus_words: list[str], is_secret: bool
) -> tuple[str, str, str]:
    """Generate `(cue, value, suffix)`, where the value is a password or a non-secret substitute."""
    first, second = rng.sample(IDENTIFIER_WORDS, 2)
    cue, suffix = (
        template.format(rng.choice(IDENTIFIER_WORDS))
        for template in rng.choice(PASSWORD_CONTEXTS)
    )
    if rng.random() < (0.1 if is_secret else 0.4):
        cue, suffix = rng.choice(PROSE_CUES), ""
    if is_secret:
        return (
            cue,
            _generate_password(rng, may_be_wordlike=cue not in PROSE_CUES),
            suffix,
        )
    word = rng.choice(
        [
            word
            for word in (
                *corpus_words,
                *rng.sample(IDENTIFIER_WORDS, 9),
                first + second,
            )
            if len(word) > 5
        ]
    )
    if cue in PROSE_CUES:
        return cue, word, suffix
    if rng.random() < 0.15:
        return (
            f"{rng.choice(['https', 'postgres', 'ssh'])}://",
            word,
            rng.choice([f"@{first}", f":{_key(rng)}@"]),
        )
    name = f"{first}_{second}"
    variable_refs = [
        f"${{{name.upper()}}}",
        f"${name.upper()}",
        f"<{name}>",
        f"{first}.{second}",
    ]
    literals = PLACEHOLDERS if "://" in cue else PLACEHOLDERS + STATUS_WORDS
    return cue, rng.choice(rng.choice([variable_refs, literals])), suffix


def _generate_password(rng: random.Random, may_be_wordlike: bool) -> str:
    symbols = "!#$%&*?@^~"
    alphabet = rng.choice(
        [
            string.ascii_lowercase,
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
        ]
    )
    word = rng.choice([str.lower, str.title])(rng.choice(IDENTIFIER_WORDS))
    return rng.choice(
        [
            "".join(rng.choices(_BASE62, k=rng.randint(6, 12))),
            "".join(rng.choices(_BASE62 + 2 * symbols, k=rng.randint(6, 20))),
            "".join(
                rng.choices(alphabet, k=rng.randint(6 if may_be_wordlike else 20, 32))
            ),
            f"{word}{rng.randrange(100, 10**4)}{rng.choice(['', rng.choice(symbols)])}",
        ]
    )


def _key(rng: random.Random) -> str:
    alphabet = rng.choice(KEY_ALPHABETS)
    parts = (
        "".join(rng.choices(alphabet, k=rng.randint(16, 44)))
        for _ in range(1 if rng.random() < 0.95 else 3)
    )
    prefix = rng.choice(KEY_PREFIXES) if rng.random() < 0.3 else ""
    return prefix + ".".join(parts) + "=" * rng.randint(0, 2) * alphabet.endswith("/")


def _generate_hard_negative(rng: random.Random, corpus_words: list[str]) -> str:
    words = rng.choices(
        corpus_words if corpus_words and rng.random() < 0.4 else IDENTIFIER_WORDS,
        k=rng.randint(2, 5),
    )
    pascal_case = "".join(map(str.title, words))
    number = rng.randrange(10 ** rng.randint(1, 4))
    iso_date = (
        f"{rng.randint(1990, 2035)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    )
    return rng.choice(
        [
            pascal_case,
            words[0] + pascal_case,
            f"{words[-1].upper()}{pascal_case}",
            f"{pascal_case}{number}",
            f"{''.join(words)}{number}",
            f"{rng.choice('_-.').join(words)}{rng.choice('_-.')}{number}",
            f"{'_'.join(words).upper()}_{number}",
            f"/{'/'.join(words)}/v{number}/{words[0].title()}.{rng.choice(['html', 'py', 'txt', 'png'])}",
            f"//{words[0]}{number}.{words[1]}.{rng.choice(['com', 'org', 'net'])}",
            f"{words[0]}-{number}.{rng.randrange(30)}.{rng.randrange(30)}-{rng.choice(['rc1', 'x86_64', 'beta2'])}",
            f"{iso_date}T{rng.randrange(24):02}",
            f"{words[0]}_{iso_date}.csv",
            f"{words[0][:3].upper()}-{iso_date[:4]}-{rng.randrange(10**6):06}",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            str(rng.randrange(10**11, 10 ** rng.randint(12, 20))),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
