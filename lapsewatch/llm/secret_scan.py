"""Detect and redact credentials in documents.

Three regular expressions detect secrets by format. Lexing assignments also detects those identifiable only from
context: literals that contain punctuation or spaces, are concatenated from parts, or flow to a sensitive name through
other variables.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.assignments import find_sensitive_literals
from lapsewatch.llm.frames import unique_column_name
from lapsewatch.llm.texts import map_texts, replace_spans

MIN_SCORE = 0.5

# Maps each kind to a regex whose first group captures the secret, and the minimum secret length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
LITERAL_KIND = "literal"
KINDS = (*PATTERNS, LITERAL_KIND)

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, score: double, target: string, match_start: int>>"


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` (in code points) of every finding in ``text``.

    Findings are sorted by start, then by kind in ``KINDS`` order; findings of different kinds may overlap. A
    ``literal`` finding has a ``score`` of at least ``min_score`` and the ``target`` name that the literal flows to.
    It is omitted if a pattern matched exactly the same span.

    ``start`` is the offset of the secret itself, and ``match_start`` is the offset of the full match. They differ only
    for the kind ``assign``, whose match begins with the sensitive keyword.

    Null and empty texts have no findings. Texts are never truncated. Rows are scanned independently, so duplicates
    get the same result and empty input gives empty output.
    """
    return docs.withColumn("secrets", _secrets_column(min_score))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each finding, or group of overlapping findings, with ``mask``. Null text stays null."""
    temp_col = unique_column_name(docs)
    scanned_df = docs.withColumn(temp_col, _secrets_column(min_score))
    return scanned_df.withColumn(
        "text", replace_spans(F.col("text"), F.col(temp_col), mask)
    ).drop(temp_col)


def _secrets_column(min_score: float) -> Column:
    def scan_block(texts: list[bytes]) -> list:
        return [
            [_scan_text(text.decode(errors="replace"), min_score) for text in texts]
        ]

    return map_texts("text", scan_block, _SECRETS_SCHEMA)["secrets"]


def _scan_text(text: str, min_score: float) -> list[tuple]:
    findings = [
        (kind, *match.span(1), None, None, match.start())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    matched_spans = {finding[1:3] for finding in findings}
    for start, end, score, target in find_sensitive_literals(text):
        if score >= min_score and (start, end) not in matched_spans:
            findings.append((LITERAL_KIND, start, end, score, target, start))
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )
