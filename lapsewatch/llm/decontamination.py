"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed and broadcast. Each task computes the same rolling hash over its documents and
verifies every hash match by comparing the words. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so matching ignores
ASCII punctuation and whitespace.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import record, unique_column_name
from lapsewatch.llm.texts import blocks, group_values_by_row, map_texts, replace_spans
from lapsewatch.llm.words import ALPHANUMERIC, GOLDEN_GAMMA, Words
from lapsewatch.sources.storage import checkpoint

NGRAM_SIZE = 10
MAX_INDEX_BYTES = 64 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ENTRY_BYTES = 48
_MATCHES_SCHEMA = "n_words long, hits array<struct<word: int, start: int, end: int>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the benchmark's (``item_id``, ``text``) rows.

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``,
    ``n_hit`` (words covered by a matching n-gram), ``item_ids`` (as sorted strings), ``spans`` (runs of matched words
    as code point offsets, end exclusive) and ``contaminated``.

    Null and empty texts have no words and never match. Duplicate documents each get a result, and duplicate items
    count once. An item with a null id still matches, but is not listed. An empty benchmark leaves all documents
    clean. If the index would exceed ``max_index_bytes``, it is broadcast in shards, with one corpus pass per shard.
    """
    ngrams = checkpoint(extract_benchmark_ngrams(benchmark, ngram_size))
    index_bytes = ngrams.agg(
        F.sum(F.octet_length(F.concat_ws("", "window", "item_id")) + _ENTRY_BYTES)
    ).first()[0]
    num_shards = math.ceil((index_bytes or 1) / max_index_bytes)
    shard = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards))

    matches_col = unique_column_name(docs, "_found")
    shard_matches_col = unique_column_name(docs, "_more")
    matches = F.col(matches_col)
    scanned = docs.withColumn(matches_col, _scan_for_ngrams(ngrams.filter(shard == 0)))
    for shard_id in range(1, num_shards):
        scanned = checkpoint(scanned).withColumn(
            shard_matches_col, _scan_for_ngrams(ngrams.filter(shard == shard_id))
        )
        scanned = scanned.withColumn(
            matches_col, _merge_matches(matches, F.col(shard_matches_col))
        ).drop(shard_matches_col)

    hits = matches["hits"]
    return scanned.withColumns(
        {
            "n_words": matches["n_words"],
            "n_hit": F.size(_filter_boundary_hits(hits, -1, 0)).cast("long"),
            "item_ids": F.sort_array(matches["item_ids"]),
            "spans": F.zip_with(
                _filter_boundary_hits(hits, -1, 1),
                _filter_boundary_hits(hits, 1, 1),
                lambda first, last: record(start=first["start"], end=last["end"]),
            ),
            "contaminated": F.size(hits) > 0,
        }
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, unchanged."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, ngram_size
    )
    return annotated.filter(~F.col("contaminated")).select("row.*")


def redact_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    filler: str = "",
) -> DataFrame:
    """Return all documents with each contaminated span of ``text`` replaced by ``filler``. Null texts stay null."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, ngram_size
    )
    redacted_row = F.col("row").withField(
        "text", replace_spans(F.col("text"), F.col("spans"), filler)
    )
    return annotated.select(redacted_row.alias("row")).select("row.*")


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return the distinct (``window``, ``item_id``) pairs, where ``window`` is a space-joined n-gram."""
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        "item_id", F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, ngram_size), " ")
    )
    non_empty_items = items.filter(F.size("words") > 0)
    return non_empty_items.select(
        F.explode(ngrams).alias("window"), F.col("item_id").cast("string")
    ).distinct()


def _scan_for_ngrams(ngrams: DataFrame) -> Column:
    broadcast_index = ngrams.sparkSession.sparkContext.broadcast(
        _build_index(ngrams.toArrow())
    )
    return map_texts(
        "text",
        lambda texts: _find_matches(texts, broadcast_index.value),
        _MATCHES_SCHEMA,
    )


def _merge_matches(left: Column, right: Column) -> Column:
    hits = F.sort_array(F.concat(left["hits"], right["hits"]))
    return record(
        n_words=left["n_words"],
        hits=hits,
        item_ids=F.array_union(left["item_ids"], right["item_ids"]),
    )


def _filter_boundary_hits(hits: Column, offset: int, max_gap: int) -> Column:
    """Keep the hits whose neighbour at ``offset`` is missing or more than ``max_gap`` words away."""
    return F.filter(
        hits,
        lambda hit, i: F.coalesce(
            F.abs(F.get(hits, i + offset)["word"] - hit["word"]) > max_gap, F.lit(True)
        ),
    )


def _rolling_hashes(words: Words, ngram_sizes: set[int]):
    """Yield each n-gram size with the hashes of the n-grams starting at each word."""
    word_hashes = ngram_hashes = words.hashes()
    for ngram_size in range(1, max(ngram_sizes, default=0) + 1):
        if ngram_size in ngram_sizes:
            yield ngram_size, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[ngram_size:]


def _build_index(pairs: pa.Table) -> dict:
    """Build a hash-sorted index of distinct n-grams and their item ids, with a prefilter that rejects most misses."""
    table = pairs.group_by("window").aggregate([("item_id", "list")])
    ngrams = table["window"].combine_chunks().cast(pa.large_binary())
    hashes = np.zeros(len(ngrams), np.uint64)
    ngram_sizes = set()
    offset = 0
    for block in blocks(ngrams):
        words = Words(block, ALPHANUMERIC)
        ngram_sizes.update(words.counts.tolist())
        for ngram_size, ngram_hashes in _rolling_hashes(words, ngram_sizes):
            row_indices = np.flatnonzero(words.counts == ngram_size)
            hashes[offset + row_indices] = ngram_hashes[words.first[row_indices]]
        offset += len(block)

    order = np.argsort(hashes)
    prefilter = np.zeros(16 << len(hashes).bit_length(), bool)
    prefilter[hashes.view(np.int64) & (len(prefilter) - 1)] = True
    item_ids = table["item_id_list"].combine_chunks().take(order)
    return {
        "widths": ngram_sizes,
        "sieve": prefilter,
        "hashes": hashes[order],
        "windows": ngrams.take(order),
        "items": item_ids,
    }


def _find_ngram_occurrences(
    words: Words, ngram_size: int, ngram_hashes: np.ndarray, index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and index entry of every verified n-gram match of the given size."""
    starts = np.flatnonzero(
        index["sieve"][ngram_hashes.view(np.int64) & (len(index["sieve"]) - 1)]
    )
    starts = starts[words.owner[starts] == words.owner[starts + ngram_size - 1]]
    low, high = (
        np.searchsorted(index["hashes"], ngram_hashes[starts], side)
        for side in ("left", "right")
    )
    match_counts = high - low
    starts = np.repeat(starts, match_counts)
    entries = np.repeat(high - np.cumsum(match_counts), match_counts) + np.arange(
        len(starts)
    )
    if not len(starts):
        return starts, entries

    candidate_words = words.take((starts[:, None] + np.arange(ngram_size)).ravel())
    word_lists = pa.LargeListArray.from_arrays(
        np.arange(len(starts) + 1) * ngram_size, candidate_words
    )
    candidate_ngrams = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
    is_match = pc.equal(candidate_ngrams, index["windows"].take(entries)).to_numpy(
        zero_copy_only=False
    )
    return starts[is_match], entries[is_match]


def _find_matches(texts: list[bytes], index: dict) -> tuple:
    words = Words(texts, ALPHANUMERIC, lower=True)
    is_hit = np.zeros(len(words.owner), bool)
    item_ids = [set() for _ in texts]
    for ngram_size, ngram_hashes in _rolling_hashes(words, index["widths"]):
        starts, entries = _find_ngram_occurrences(
            words, ngram_size, ngram_hashes, index
        )
        for offset in range(ngram_size):
            is_hit[starts + offset] = True
        for row_index, entry in set(
            zip(words.owner[starts].tolist(), entries.tolist())
        ):
            item_ids[row_index].update(index["items"][entry].as_py())

    hit_indices = np.flatnonzero(is_hit)
    row_indices = words.owner[hit_indices]
    text_start, start, end = words.code_points(
        np.stack(
            [
                words.origins[row_indices],
                words.starts[hit_indices],
                words.ends[hit_indices],
            ]
        )
    )
    fields = np.stack(
        [hit_indices - words.first[row_indices], start - text_start, end - text_start]
    ).astype(np.int32)
    hits = pa.StructArray.from_arrays(list(fields), ["word", "start", "end"])
    return (
        words.counts,
        group_values_by_row(hits, row_indices, len(texts)),
        [list(ids - {None}) for ids in item_ids],
    )
