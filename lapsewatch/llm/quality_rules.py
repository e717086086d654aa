"""Filter repetitive or incompressible text by its Zstandard compression ratio.

The compression ratio of prose (compressed bytes / raw bytes) lies in a narrow band that decreases with text length.
Boilerplate and repeated text fall below the band; encoded data and noise lie above it. Fixed-size chunks are also
checked, because a repetitive half and a noisy half can average out to an acceptable overall ratio.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import expand_struct
from lapsewatch.llm.texts import map_texts
from lapsewatch.llm.words import Words, dense_ids

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

# ASCII whitespace and UTF-8 continuation bytes. Removing them leaves one byte per code point in a word.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, ratio double, chunk_ratios array<double>"
)


class CompressionBand(NamedTuple):
    """Allowed compression ratio range for text lengths from ``from_bytes`` up to the next band."""

    from_bytes: int
    lowest: float
    highest: float


# Wide enough for prose in alphabetic scripts at level 3. Base64 of random data compresses to about 0.76.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(0, 0.45, float("inf")),
    CompressionBand(128, 0.40, 1.00),
    CompressionBand(256, 0.35, 0.90),
    CompressionBand(512, 0.30, 0.80),
    CompressionBand(1024, 0.26, 0.74),
    CompressionBand(4096, 0.20, 0.68),
    CompressionBand(16384, 0.16, 0.64),
    CompressionBand(65536, 0.14, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Each chunk is checked against the band for ``chunk_bytes``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_bad_chunk_percent: int = 30

    def __post_init__(self):
        starts = [band.from_bytes for band in self.bands]
        if starts[:1] != [0] or starts != sorted(set(starts)) or self.chunk_bytes < 1:
            raise ValueError(
                "Bands must start at 0 bytes and rise, and chunks must not be empty."
            )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for ``text``, the compression rejection ``reason`` (if any) and a ``kept`` flag.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered
    by a repeated trigram), ``n_bytes``, ``ratio`` and ``chunk_ratios``. A text with too few words, or too many
    repeated ones, is flagged ``base_failed`` and rejected regardless of its compression ratios.

    Null text is treated as empty: its counts are 0, its ratio is null and it is rejected. Texts are never truncated.
    Rows are evaluated independently, so duplicates get the same result and empty input gives empty output.
    Thresholds are inclusive.
    """
    metrics_df = expand_struct(
        docs,
        map_texts(
            "text", lambda texts: _compute_metrics(texts, rules), _METRICS_SCHEMA
        ),
    )
    bad_chunks = F.filter(
        "chunk_ratios",
        lambda ratio: _compression_violation(
            ratio, F.lit(rules.chunk_bytes), rules
        ).isNotNull(),
    )
    too_many_bad_chunks = 100 * F.size(bad_chunks).cast(
        "long"
    ) > rules.max_bad_chunk_percent * F.size("chunk_ratios").cast("long")
    reason = F.coalesce(
        _compression_violation(F.col("ratio"), F.col("n_bytes"), rules),
        F.when(too_many_bad_chunks, "bad_chunks"),
    )
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "reason": reason,
            "kept": ~base_failed & reason.isNull(),
        }
    )


def _compression_violation(
    ratio: Column, length: Column, rules: QualityRules
) -> Column:
    """Return the rejection reason for a ratio outside the band for its length, or null if it is within the band."""
    violation = F.lit(None).cast("string")
    for band in rules.bands:
        band_violation = F.when(ratio < band.lowest, "repetitive").when(
            ratio > band.highest, "incompressible"
        )
        violation = F.when(length >= band.from_bytes, band_violation).otherwise(
            violation
        )
    return violation


def _compute_metrics(texts: list[bytes], rules: QualityRules) -> tuple:
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)

    def compute_ratio(data: bytes) -> float | None:
        return len(compressor.compress(data)) / len(data) if data else None

    words = Words(texts)
    return (
        words.counts,
        [len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        [len(text) for text in texts],
        [compute_ratio(text) for text in texts],
        [
            [compute_ratio(chunk) for chunk in _split_chunks(text, rules.chunk_bytes)]
            for text in texts
        ],
    )


def _split_chunks(text: bytes, size: int) -> list[bytes]:
    """Split a text into fixed-size chunks, or none if it fits in one. The last chunk may overlap the previous one."""
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) > size
        else []
    )
    return [text[start : start + size] for start in starts]


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    shingle_starts, shingle_ids = words.shingle_ids(REPEAT_NGRAM_SIZE)
    text_shingle_ids = dense_ids(
        shingle_ids * len(words.counts) + words.owner[shingle_starts]
    )
    repeat_starts = shingle_starts[np.bincount(text_shingle_ids)[text_shingle_ids] > 1]
    is_repeated = np.zeros(len(words.owner), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.owner[is_repeated], minlength=len(words.counts))
