"""Test rule-based secret detection, the character CNN and redaction. All keys and passwords here are fake."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tallygate.llm import character_network, queries, secret_labels, secret_scan
from tallygate.llm.character_network import SecretCandidate
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.data import index_by, collect_rows

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def naive_findings(text):
    findings = [
        (m.start(), 0, "assign", m.end())
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    findings += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def make_fake_key(seed, length=32):
    return "".join(
        random.Random(f"test {seed}").choices(
            string.ascii_letters + string.digits, k=length
        )
    )


@pytest.fixture(scope="module")
def detector(spark):
    docs = documents(spark, [(n, prose(n, 30)) for n in range(300)])
    return secret_scan.train_detector(secret_labels.label_findings(docs))


def test_gradients_match_finite_differences():
    network = character_network.CharacterCNN(rng := np.random.default_rng(0))
    network.parameters = [
        param + rng.normal(0, 0.01, param.shape) for param in network.parameters
    ]
    candidates = [
        SecretCandidate("key: ", make_fake_key(1), " x"),
        SecretCandidate("", "plainName12", ""),
    ]
    _, windows = zip(*character_network.iter_input_windows(candidates))
    inputs = character_network.encode_windows(windows)
    targets = np.array([1.0, 0.0])

    def compute_loss():
        logits = network.forward(inputs)[0]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for param, gradient in zip(network.parameters, network.gradients(inputs, targets)):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-8, param.shape)
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_rule_findings_match_naive_implementation(spark, detector):
    rng = random.Random(1)
    parts = [
        "Token",
        "API_key",
        "paſſword",
        "secret",
        *'" =:',
        "abc",
        "é🙂",
        "AKIA",
        "X" * 8,
        "abcdef" * 2,
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000) + " token=abcdef"]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(1500)]
    rows = collect_rows(
        secret_scan.scan_secrets(
            documents(spark, [*enumerate(texts), (4, "one"), (None, None)]), detector
        )
    )
    assert len(rows) == len(texts) + 2
    assert {finding["kind"] for row in rows for finding in row["findings"]} >= set(
        secret_scan.RULES
    )
    for row in rows:
        rule_findings = [
            (f["kind"], f["start"], f["end"])
            for f in row["findings"]
            if f["kind"] != "model"
        ]
        assert rule_findings == naive_findings(texts[row["doc_id"] or 0] or "")
    assert secret_scan.scan_secrets(documents(spark, []), detector).isEmpty()


def test_detector_flags_unseen_keys_and_ignores_identifiers(detector):
    keys = [
        SecretCandidate(prose(n, 5) + " ", make_fake_key(n, 20 + n % 90), " and so")
        for n in range(300)
    ]
    non_secrets = "getElementById ReportServerConfig 2021-07-04T10 192.168.100.200 4000123412341234 user_table_2019".split()
    assert detector.recall >= 0.98 and detector.precision >= 0.95
    assert (detector.probabilities(keys) >= detector.threshold).mean() >= 0.95
    assert (
        detector.probabilities(
            [SecretCandidate("see the ", value, " for") for value in non_secrets]
        )
        < detector.threshold
    ).all()
    assert (
        detector.probabilities(
            [SecretCandidate("", "reportServer" * 5000 + make_fake_key(0, 40), "")]
        )
        >= detector.threshold
    )


def test_threshold_is_lowered_to_meet_min_recall():
    candidates = [SecretCandidate("", make_fake_key(n), "") for n in range(400)]
    detector = character_network.fit_detector(
        candidates, np.arange(400) % 5 == 0, min_recall=0.9
    )
    assert detector.recall >= 0.9 and detector.threshold < 0.5


def test_redaction(spark, detector):
    texts = [
        None,
        "",
        "nothing here",
        f'é token = "{"0a" * 20}" then {make_fake_key(1)} end',
    ]
    docs = documents(spark, enumerate(texts))
    redacted = index_by(
        "doc_id", secret_scan.redact(docs, detector, ["doc_id", "kept"]), "text"
    )
    assert redacted == dict(
        enumerate([*texts[:3], 'é token = "[REDACTED]" then [REDACTED] end'])
    )


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_letters + string.digits, 8),
        (string.ascii_letters + "!#$%&*@" * 3, 14),
        (string.ascii_lowercase, 24),
    ],
)
def test_detects_secrets_of_any_format_in_credential_contexts(
    spark, detector, alphabet, length
):
    # These passwords are fake test data.
    templates = [
        "pwd={}",
        "Authorization: Bearer {}",
        "mysql://root:{}@db.example.org/shop",
        'DB_PASS="{}"',
        "--key {}",
    ]
    values = ["".join(random.Random(n).choices(alphabet, k=length)) for n in range(300)]
    texts = [
        f"{prose(n, 9)} {templates[n % 5].format(value)} {prose(-n, 9)}"
        for n, value in enumerate(values)
    ]
    findings = index_by(
        "doc_id",
        secret_scan.scan_secrets(documents(spark, enumerate(texts)), detector),
        "findings",
    )
    detected = [
        any(values[n] in text[f["value_start"] : f["end"]] for f in findings[n])
        for n, text in enumerate(texts)
    ]
    assert sum(detected) >= 0.98 * len(texts)


def test_ignores_words_and_placeholders_after_credential_keywords(spark, detector):
    texts = [
        "and so the key is patience, they say",
        "set pwd=${DB_SECRET} first",
        "a header auth: required here",
    ]
    assert (
        secret_scan.scan_secrets(documents(spark, enumerate(texts)), detector)
        .filter("size(findings) > 0")
        .collect()
        == []
    )


def test_non_candidate_secrets_count_against_recall(spark):
    # These keys are fake. Those without a preceding credential keyword are too short to be candidates.
    rows = [
        ("pwd=" if n % 2 else "so ", make_fake_key(n, 8), "", True) for n in range(200)
    ]
    rows += [("see ", f"reportServer{n}", "", False) for n in range(200)]
    findings_df = spark.createDataFrame(
        rows, "before string, value string, after string, secret boolean"
    )
    with pytest.warns(character_network.RecallWarning, match="No threshold finds 98%"):
        assert 0.3 < secret_scan.train_detector(findings_df).recall < 0.7


def test_secret_spans_query_matches_naive_implementation(spark, sample, texts):
    rows = collect_rows(queries.secret_spans(spark, sample.dir))
    assert len(rows) == len(texts) and sum(row["n_assign"] for row in rows) > 0
    for row in rows:
        rule_spans = [
            ":".join(map(str, finding))
            for finding in naive_findings(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(rule_spans)
        assert set(rule_spans) <= set(row["spans"].split(","))
    assert sum("model" in row["spans"] for row in rows) <= 0.005 * len(rows)
