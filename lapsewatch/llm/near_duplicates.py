"""Cluster near-duplicate documents using SuperMinHash LSH banding, exact verification and union-find.

1. Identical texts are deduplicated into one node, so exact duplicates add no further work.
2. Nodes whose signatures match in a band share a bucket. All buckets with the same minimum node, their pivot, form a
   candidate set. Every candidate pair lies within such a set, but the pairs are never materialized.
3. A task verifies a tile (a batch of a few hundred texts) on their full shingle sets and returns a spanning forest of
   the edges. A small candidate set is one tile. An oversized one is split into small probe tiles, each with the pivot.
4. Unresolved pairs in oversized sets are then checked exactly. Texts whose component shares too few shingles with the
   others are pruned, which eliminates boilerplate-only overlap. The rest are compared in tiles of two blocks each,
   skipping pairs of blocks that both belong to the largest component.

The cost is linear in the corpus size, unless many texts are all just below the similarity threshold with each other.
Even then only the number of tiles grows, not their size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.components import connected_components, merge_components
from lapsewatch.llm.frames import (
    replicate_rows,
    lookup_as_struct,
    nulls_last_key,
    record,
    unique_column_name,
    salted_join,
    with_group_aggregates,
)
from lapsewatch.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    compute_signatures,
)
from lapsewatch.llm.texts import blocks, map_texts
from lapsewatch.llm.words import Words, dense_ids
from lapsewatch.sources.storage import checkpoint

# Probing an oversized candidate set need not be exhaustive, so its tiles can be small, which reduces task skew.
PROBES_PER_BLOCK = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near-duplicates when the Jaccard similarity of their word shingles is at least ``percent`` percent.

    The number of bands keeps the false negative rate for a pair exactly at the threshold within ``miss_rate``. The
    block sizes bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    band_slots: int = 6
    miss_rate: float = 1e-6
    block_texts: int = 250
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.bands * self.band_slots > 1 << 12
        ):
            raise ValueError(
                "Shingles need a word, percent lies in 1 to 100, and a low one needs fewer band slots."
            )

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_slots
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size is a single
    shingle; one that is null or has no words has no shingles and matches nothing. Texts are never truncated. Every row
    counts as a document, even if it duplicates another row or its id. Null ids sort last.
    Other columns are ignored, and empty input gives empty output.
    """
    component = F.col("keeper.doc_id")
    return _with_representatives(docs, settings).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one unchanged row per component, the one with the smallest id. Texts without words are all kept."""
    doc_key = record(doc_id=F.col("doc_id"), digest=F.col("digest"))
    duplicate_keys = (
        _with_representatives(docs, settings)
        .filter(F.col("n_shingles") > 0)
        .groupBy(doc_key.alias("key"), (doc_key == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    temp_col = unique_column_name(docs)
    flagged = lookup_as_struct(
        docs, _document_key(), duplicate_keys.drop("count"), temp_col, "left"
    )
    deduped_representatives = flagged.filter(F.col(temp_col)["stays"]).dropDuplicates(
        [temp_col]
    )
    return (
        flagged.filter(F.col(temp_col).isNull())
        .union(deduped_representatives)
        .drop(temp_col)
    )


def _document_key() -> Column:
    return record(
        doc_id=F.col("doc_id"),
        digest=F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)),
    )


def _with_representatives(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's document key and shingle count, with the key of its component's representative."""
    sketched = docs.select(
        _document_key().alias("identity"), _minhash_sketch(settings).alias("sketch")
    )
    sketches = checkpoint(sketched.select("identity.*", "sketch.*"))
    nodes = checkpoint(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    clustered = _with_components(
        nodes.drop("bands"), _find_components(docs, nodes, settings)
    )
    doc_key = F.struct("doc_id", "digest")
    min_doc_key = F.min_by(doc_key, F.struct(nulls_last_key(F.col("doc_id")), "digest"))
    representatives = with_group_aggregates(
        clustered, "group", "node", keeper=min_doc_key
    ).select("digest", "keeper")
    rows = salted_join(
        sketches.drop("bands"), representatives, "digest", "doc_id", "left"
    )
    return rows.withColumn("keeper", F.coalesce("keeper", doc_key))


def _minhash_sketch(settings: SimilaritySettings) -> Column:
    shingle_size = settings.shingle_words
    num_bands = settings.bands
    num_slots = settings.bands * settings.band_slots

    def compute_sketches(texts: list[bytes]) -> tuple:
        hashes, row_indices = hash_shingles(texts, shingle_size)
        band_keys = compute_band_keys(
            compute_signatures(hashes, row_indices, len(texts), num_slots), num_bands
        )
        return np.bincount(row_indices, minlength=len(texts)), list(band_keys)

    return map_texts("text", compute_sketches, "n_shingles long, bands array<long>")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component id as ``group``. An isolated node is its own component."""
    return rows.join(components, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _count_blocks(settings: SimilaritySettings, condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the texts matching ``condition``."""
    block_fraction = F.greatest(
        F.col("n_shingles") / settings.block_shingles, F.lit(1 / settings.block_texts)
    )
    return F.ceil(
        F.sum(F.when(condition, F.least(block_fraction, F.lit(1))).otherwise(0))
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    node = F.col("node")
    pivot = F.col("pivot")
    is_oversized = F.col("blocks") > 1
    entries = nodes.select(node, "n_shingles", F.explode("bands").alias("bucket"))
    bucketed = with_group_aggregates(
        entries, "bucket", "node", pivot=F.min(node), members=F.count("*")
    )
    pivot_edges = (
        bucketed.filter(F.col("members") > 1)
        .select(pivot, node, "n_shingles")
        .distinct()
    )
    candidates = checkpoint(
        with_group_aggregates(
            pivot_edges, "pivot", "node", blocks=_count_blocks(settings, node != pivot)
        )
    )

    candidate_keys = nodes.join(candidates, "node", "semi").select(
        F.struct("doc_id", "digest").alias("key"), node
    )
    candidate_docs = lookup_as_struct(
        docs.select("doc_id", "text"), _document_key(), candidate_keys, "wanted"
    )
    texts = checkpoint(
        candidate_docs.select("wanted.node", "text").dropDuplicates(["node"])
    )

    num_probes = F.when(is_oversized, F.col("blocks") * PROBES_PER_BLOCK).otherwise(1)
    assignments = _assign_probe_tiles(
        candidates.select(node, node.alias("group"), pivot, num_probes.alias("probes")),
        texts,
    )
    components = checkpoint(
        connected_components(
            _verify_candidates(assignments, ["pivot", "probe"], settings)
        )
    )

    oversized = candidates.filter(is_oversized)
    if oversized.isEmpty():
        return components
    assignments = _assign_remaining_tiles(
        _with_components(oversized, components), texts, settings
    ).join(texts, "node")
    merges = connected_components(
        _verify_candidates(assignments, ["core", "low", "high"], settings)
    )
    return checkpoint(
        merge_components(
            _with_components(candidates.select(node).distinct(), components), merges
        )
    )


def _assign_probe_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each text to one probe tile of its candidate set, and replicate the pivot to all of them in parallel."""
    node = F.col("node")
    pivot = F.col("pivot")
    num_probes = F.col("probes")
    with_texts = members.join(texts, "node")
    is_replicated = (node == pivot) & (num_probes > 1)
    unreplicated = with_texts.filter(~is_replicated).withColumn(
        "probe", F.pmod(F.xxhash64(pivot, node), num_probes)
    )
    return unreplicated.unionByName(
        replicate_rows(with_texts.filter(is_replicated), "pivot", num_probes, "probe")
    )


def _assign_remaining_tiles(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Assign oversized candidate sets to tiles so that every pair that could still merge two components shares a tile.

    Candidate sets with the same largest component (``core``) overlap heavily and are processed together.
    """
    node = F.col("node")
    component = F.col("group")
    core = F.col("core")
    sizes = members.groupBy("pivot", component).count().groupBy("pivot")
    cores = sizes.agg(
        F.max_by(component, F.struct("count", component)).alias("core"),
        F.count("*").alias("groups"),
    )
    unresolved = salted_join(
        members, cores.filter(F.col("groups") > 1), "pivot", "node"
    )
    unresolved = checkpoint(
        unresolved.select(core, node, component, "n_shingles").distinct()
    )

    shared_counts = _count_cross_group_shingles(
        unresolved.select(node, component).distinct().join(texts, "node"), settings
    )
    can_meet_threshold = 100 * F.col("shared") >= settings.percent * F.col("n_shingles")
    candidates = checkpoint(
        salted_join(unresolved, shared_counts, "group", "node").filter(
            can_meet_threshold
        )
    )

    non_core_blocks = F.col("outer")
    core_blocks = F.col("inner")
    node_hash = F.xxhash64(node)
    with_counts = with_group_aggregates(
        candidates,
        "core",
        "node",
        outer=_count_blocks(settings, component != core),
        inner=_count_blocks(settings, component == core),
    )
    block_id = F.when(
        component == core, non_core_blocks + F.pmod(node_hash, core_blocks)
    ).otherwise(F.pmod(node_hash, non_core_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(component == core, non_core_blocks).otherwise(
            non_core_blocks + core_blocks
        )
        - 1,
    )
    pairs = with_counts.filter(non_core_blocks > 0).select(
        core,
        node,
        component,
        block_id.alias("own"),
        F.explode(paired_blocks).alias("other"),
    )
    return pairs.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )


def _count_cross_group_shingles(
    members: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Count each component's shingles that also occur in another component: its total minus those unique to it."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch["group"].to_numpy()
            for texts in blocks(batch["text"]):
                hashes, row_indices = hash_shingles(texts, settings.shingle_words)
                pairs = pa.table(
                    {"group": components[row_indices], "shingle": hashes.view(np.int64)}
                )
                yield from pairs.group_by(
                    pairs.column_names, use_threads=False
                ).aggregate([]).to_batches()
                components = components[len(texts) :]

    # Sort by component so that the shingles its texts have in common are deduplicated before the shuffle.
    sorted_texts = members.select(
        "group", F.col("text").cast("binary")
    ).sortWithinPartitions("group")
    component_shingles = sorted_texts.mapInArrow(
        extract_shingles, "group long, shingle long"
    ).distinct()
    counts = (
        component_shingles.withColumn("holder", F.col("group"))
        .groupingSets([["holder"], ["shingle"]], "holder", "shingle")
        .agg(F.count("*").alias("rows"), F.min("group").alias("group"))
    )
    contribution = F.when(F.col("shingle").isNull(), F.col("rows")).when(
        F.col("rows") == 1, -1
    )
    return counts.groupBy("group").agg(F.sum(contribution).alias("shared"))


def _verify_candidates(
    assignments: DataFrame, tile_cols: list[str], settings: SimilaritySettings
) -> DataFrame:
    """Return edges between the components of similar texts within each tile."""

    def verify_tile(members: pa.Table) -> pa.Table:
        components = members["group"].to_numpy()
        merged = _merge_similar(members["text"].to_pylist(), components, settings)
        left, first_indices = np.unique(components, return_index=True)
        return pa.table({"left": left, "right": merged[first_indices]}).filter(
            left != merged[first_indices]
        )

    tile_rows = assignments.select(*tile_cols, "group", F.col("text").cast("binary"))
    return tile_rows.groupBy(*tile_cols).applyInArrow(
        verify_tile, "left long, right long"
    )


def _merge_similar(
    texts: list[bytes], components: np.ndarray, settings: SimilaritySettings
) -> np.ndarray:
    """Merge the components of similar texts. Uses exact shingle bitmaps, so hash collisions cannot cause a match."""
    words = Words(texts, lower=True)
    starts, shingles = words.shingle_ids(settings.shingle_words)
    entries = np.sort(shingles * len(texts) + words.owner[starts])
    shingles, row_indices = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(texts)
    )
    sizes = np.bincount(row_indices)

    is_shared = np.bincount(shingles)[shingles] > 1
    col_indices, bits = np.divmod(dense_ids(shingles[is_shared]), 64)
    bitmaps = np.zeros((len(texts), col_indices.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        row_indices[is_shared] * bitmaps.shape[1] + col_indices,
        np.uint64(1) << bits.view(np.uint64),
    )

    merged = components.copy()
    for i in range(1, len(texts)):
        candidates = np.flatnonzero(merged[:i] != merged[i])
        intersection = np.bitwise_count(bitmaps[candidates] & bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * intersection
            >= settings.percent * (sizes[candidates] + sizes[i] - intersection)
        ]
        if len(matches):
            merged[np.isin(merged, merged[matches])] = merged[i]
    return merged
