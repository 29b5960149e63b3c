"""Detect and redact credentials in text.

Three fixed regex rules detect obvious secrets. In addition, every long string that is not an ordinary word and every
value that follows a credential cue is a candidate. A character-level network classifies each candidate using its
value and surrounding context.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallygate.llm.character_network import (
    AFTER,
    BEFORE,
    SecretCandidate,
    SecretDetector,
    fit_detector,
)
from tallygate.llm.corpus import map_texts, exclude_columns
from tallygate.llm.learning import sample
from tallygate.session import materialize

PLACEHOLDER = "[REDACTED]"

# Maps each finding kind to its regex and the minimum length of its `value` group.
RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
KINDS = (*RULES, "model")

_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}"
)
_NON_WORD_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")
_CREDENTIAL_PATTERN = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth(?:orization)?|credentials?)"
_CUE_PATTERN = re.compile(
    rf"""(?ai){_CREDENTIAL_PATTERN}["']?(?:[ \t]*(?:=>|:=|[:=])[ \t]*(?:(?:bearer|basic|token) +)?| is:? +)"""
    rf"|--(?:[a-z]+[-_])*(?:api)?{_CREDENTIAL_PATTERN} +|bearer +"
)
# Quoted values may contain spaces. Unquoted values end at whitespace, with trailing punctuation stripped.
_CUED_VALUE_PATTERN = re.compile(r""""([^"\n]*)"|'([^'\n]*)'|["']?(\S+)""")
_CLOSING, _MIN_CUED_CHARS = ".,;)\"'", 6
_URL_USERINFO_PATTERN = re.compile(r"://([^\s/:@]*)(?::([^\s/]+))?@")
# Any text with a finding or candidate matches this pattern, so a cheap prefilter can skip most texts.
_PREFILTER_PATTERN = (
    rf"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{{24}}|(?i:bearer|{_CREDENTIAL_PATTERN})"
)
_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: int, end: int, value_start: int, probability: double>>"


class Finding(NamedTuple):
    """A detected span in code points, end exclusive. The secret value starts at `value_start`, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int
    probability: float = 1.0


def scan_secrets(
    docs: DataFrame, detector: SecretDetector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `findings` for each text, sorted by start offset and then in `KINDS` order.

    Rule matches are always reported. Candidates that meet the detector's threshold and are not contained in a rule
    match are added with kind `model`. Null or empty text has no findings. Rows are processed independently, without
    a shuffle, so ids may be null or duplicated.
    """
    return map_texts(
        docs, lambda texts: [_detect_secrets(texts, detector)], _FINDINGS_SCHEMA, keep
    )


def redact(
    docs: DataFrame, detector: SecretDetector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace every secret that `scan_secrets` detects in `text` with `PLACEHOLDER` and add the `findings`.

    Null text remains null.
    """

    def redact_texts(texts: pa.Array) -> list:
        findings = _detect_secrets(texts, detector)
        redacted = [
            _redact_text(texts[row_idx].as_py(), row_findings) if row_findings else None
            for row_idx, row_findings in enumerate(findings)
        ]
        return [redacted, findings]

    passthrough_columns = [
        f"`{name}`" for name in exclude_columns(keep, "text", "findings")
    ]
    source = docs.selectExpr(
        f"struct({', '.join(passthrough_columns)}) AS kept", "text"
    )
    scanned = map_texts(
        source, redact_texts, f"redacted string, {_FINDINGS_SCHEMA}", source.columns
    )
    return scanned.selectExpr("kept.*", "coalesce(redacted, text) AS text", "findings")


def train_detector(
    findings: DataFrame, max_per_class: int = 3000, min_recall: float = 0.98
) -> SecretDetector:
    """Train the detector on labelled findings with the columns `before`, `value`, `after` and boolean `secret`.

    Samples at most `max_per_class` distinct findings per class by hash, ignoring rows with no value or label.
    The threshold targets at least `min_recall` on held-out secrets, limited by what `scan_secrets` can detect:
    a secret that is not extracted as a candidate in its context counts as a false negative.
    """
    valid_findings = findings.filter("value <> ''").selectExpr(
        "coalesce(before, '') AS before",
        "value",
        "coalesce(after, '') AS after",
        "secret",
    )
    deduplicated = materialize(valid_findings.distinct())
    positives, negatives = (
        sample(deduplicated.filter(condition), max_per_class)
        for condition in ("secret", "NOT secret")
    )
    rows = sorted(positives.union(negatives).collect())
    candidates = [SecretCandidate(*row[:3]) for row in rows]
    labels = np.array([row.secret for row in rows], bool)
    is_detectable = np.array(
        [_is_within_spans(candidate, _candidate_spans) for candidate in candidates],
        bool,
    )
    return fit_detector(candidates, labels, min_recall, seen=is_detectable)


def has_credential_cue(candidate: SecretCandidate) -> bool:
    """Return whether the value follows a credential cue or is part of a URL's userinfo."""
    return _is_within_spans(candidate, _cued_value_spans)


def find_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, list[Finding], list[tuple[int, SecretCandidate, bool]]]]:
    """Yield the row index, rule findings and candidates for each text that may contain a secret.

    Each candidate includes its start offset and whether a rule finding covers it.
    """
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).tolist():
        text = texts[row_idx].as_py()
        rule_findings = [
            Finding(kind, match.start(), match.end(), match.start("value"))
            for kind, (pattern, min_length) in RULES.items()
            for match in re.finditer(pattern, text)
            if len(match["value"]) >= min_length
        ]
        rule_findings.sort(key=lambda finding: finding.start)
        starts = [finding.start for finding in rule_findings]
        max_ends = list(
            itertools.accumulate(
                (finding.end for finding in rule_findings), max, initial=0
            )
        )
        candidates = [
            (
                start,
                SecretCandidate(
                    text[max(start - BEFORE, 0) : start],
                    text[start:end],
                    text[end : end + AFTER],
                ),
                max_ends[bisect.bisect_right(starts, start)] >= end,
            )
            for start, end in _candidate_spans(text)
        ]
        yield row_idx, rule_findings, candidates


def _candidate_spans(text: str) -> list[tuple[int, int]]:
    non_word_spans = (
        match.span()
        for match in _CANDIDATE_PATTERN.finditer(text)
        if _NON_WORD_PATTERN.search(match[0])
    )
    return sorted({*non_word_spans, *_cued_value_spans(text)})


def _cued_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of values after credential cues and in URL userinfo, regardless of their characters."""
    cursor = 0
    for cue in _CUE_PATTERN.finditer(text):
        if cue.end() >= cursor and (
            match := _CUED_VALUE_PATTERN.match(text, cue.end())
        ):
            value = match[3].rstrip(_CLOSING) if match[3] else match[match.lastindex]
            start = match.start(match.lastindex)
            cursor = match.end(3)
            if len(value) >= _MIN_CUED_CHARS:
                yield start, start + len(value)
    for userinfo in _URL_USERINFO_PATTERN.finditer(text):
        if len(userinfo[1]) >= _MIN_CUED_CHARS:
            yield userinfo.span(1)
        if userinfo[2]:
            yield userinfo.span(2)


def _is_within_spans(
    candidate: SecretCandidate, find_spans: Callable[[str], Iterable[tuple[int, int]]]
) -> bool:
    value_start = len(candidate.before)
    return any(
        start <= value_start and value_start + len(candidate.value) <= end
        for start, end in find_spans("".join(candidate))
    )


def _detect_secrets(texts: pa.Array, detector: SecretDetector) -> list[list[Finding]]:
    findings, all_candidates = [[] for _ in range(len(texts))], []
    for row_idx, rule_findings, candidates in find_candidates(texts):
        findings[row_idx] = rule_findings
        all_candidates += [(row_idx, *candidate) for candidate in candidates]
    probabilities = detector.probabilities(
        [candidate for _, _, candidate, _ in all_candidates]
    )
    for (row_idx, start, candidate, covered_by_rule), probability in zip(
        all_candidates, probabilities.tolist()
    ):
        if probability >= detector.threshold and not covered_by_rule:
            findings[row_idx].append(
                Finding(
                    "model", start, start + len(candidate.value), start, probability
                )
            )
    return [
        sorted(
            row_findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )
        for row_findings in findings
    ]


def _redact_text(text: str, findings: Sequence[Finding]) -> str:
    """Replace each run of overlapping secrets with a single placeholder."""
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
