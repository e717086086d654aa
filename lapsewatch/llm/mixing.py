"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks of words.

Each source's documents are concatenated in seeded random order, repeated for the maximum number of epochs, and split
into blocks. Blocks are allocated to sources by the highest quotients of their target divided by 1, 3, 5 and so on.
Any run of consecutive allocations is proportional, so splitting them into shards gives each shard integer quotas with
the same proportions as the overall mix. A source fills its quotas by reading its blocks cyclically from a seeded
offset, so no document is repeated before all have been used once.

Everything is a DataFrame operation. Word offsets are computed per hash range of the shuffle key (the ``lane`` column),
so even a source that holds most of the corpus is spread over all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import (
    replicate_rows,
    floor_div,
    lookup_as_struct,
    nulls_last_key,
    record,
    get_shuffle_partitions,
)
from lapsewatch.operators.ordering import running_totals, with_positions
from lapsewatch.sources.storage import checkpoint


@dataclass(frozen=True)
class MixSettings:
    """The mix has ``budget`` times the corpus's words and includes each document at most ``max_epochs`` times.

    Unless ``block_words`` is given, blocks are sized so that the average source is allocated ``blocks_per_source``.
    """

    budget: float = 1.5
    max_epochs: int = 2
    shards: int = 40
    block_words: int | None = None
    blocks_per_source: int = 1024
    seed: int = 42

    def __post_init__(self):
        if (
            self.budget < 0
            or min(
                self.max_epochs,
                self.shards,
                self.blocks_per_source,
                self.block_words or 1,
            )
            < 1
        ):
            raise ValueError(
                "The budget must not be negative, and epochs, shards and blocks must be at least 1."
            )


@dataclass(frozen=True)
class MixPlan:
    """The corpus with each document's word offset within its source, and the allocated blocks with their shards."""

    placed: DataFrame
    blocks: DataFrame
    block_words: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        source = F.col("key.origin.value").alias("source")
        return self.blocks.groupBy("shard", source).agg(F.count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return the document segments in each block: ``n_words`` words starting at the zero-based ``first_word``."""
        return self._pieces("inner").select(
            "won.shard",
            F.col("lane.origin.value").alias("source"),
            "block",
            "doc_id",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled word count ``taken``."""
        sampled_words = F.sum(
            F.when(F.col("won").isNotNull(), F.col("n_words")).otherwise(0)
        )
        grouped = self._pieces("left").groupBy(
            "lane", "number", "doc_id", "size", "source_size", "target"
        )
        return (
            grouped.agg(sampled_words.alias("taken"))
            .withColumn("source", F.col("lane.origin.value"))
            .drop("lane", "number")
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole, unchanged documents, with one row each time a document's middle word is sampled."""
        midpoint = floor_div(F.col("size"), 2) - F.col("first_word")
        return (
            self._pieces("inner")
            .filter((midpoint >= 0) & (midpoint < F.col("n_words")))
            .select("row.*")
        )

    def _pieces(self, how: str) -> DataFrame:
        size = F.col("size")
        block = F.col("block")
        block_words = self.block_words
        start = F.col("epoch") * F.col("source_size") + F.col("offset")
        block_ids = F.sequence(
            floor_div(start, block_words),
            floor_div(start + F.greatest(size - 1, F.lit(0)), block_words),
        )
        first_word = F.greatest(block * block_words - start, F.lit(0))
        segments = (
            self.placed.withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
            )
            .withColumn("block", F.explode(block_ids))
            .withColumns(
                {
                    "first_word": first_word,
                    "n_words": F.least((block + 1) * block_words - start, size)
                    - first_word,
                }
            )
        )
        return lookup_as_struct(
            segments, F.struct("lane.origin", "block"), self.blocks, "won", how
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with null last."""
    ranked = with_positions(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        ((F.col("position") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of the (``doc_id``, ``text``, ``source``) rows from a table of ``source`` and ``weight``.

    The budget is split by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources by weight. Each source then meets its target to within about two blocks. The
    result does not depend on row order or partitioning.

    A document's size is its word count, split on ASCII whitespace. Null and empty texts have size 0 and are never
    sampled; a long text spans multiple blocks. Null is treated as a regular source. A source without a positive weight
    is excluded, and one with several weights uses the largest. Duplicate rows are separate documents, and ties between
    quotients go to the source that sorts first. Empty input gives an empty mix.
    """
    source_key = nulls_last_key(F.col("source"))
    shuffle_key = F.xxhash64(F.lit(settings.seed), "doc_id", "text")
    range_key = record(
        origin=source_key,
        range=F.shiftright(shuffle_key, 62 - get_shuffle_partitions(docs).bit_length()),
    )
    size = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        shuffle_key.alias("lot"),
        range_key.alias("lane"),
        size.alias("size"),
    )

    range_sizes = checkpoint(
        rows.groupBy("lane.origin", "lane.range").agg(F.sum("size").alias("words"))
    )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(source_key.alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = range_sizes.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    sources = _with_targets(
        checkpoint(
            source_sizes.join(source_weights, "origin", "left").fillna(0.0, "weight")
        ),
        settings,
    )
    blocks, block_words = _allocate_blocks(
        sources.filter(F.col("target") > 0), settings
    )

    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("range")
    ) - F.col("words")
    range_offsets = range_sizes.join(sources, "origin").select(
        F.struct("origin", "range").alias("key"),
        preceding_words.alias("offset"),
        "source_size",
        "target",
    )
    range_window = (
        Window.partitionBy("lane")
        .orderBy("lot", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = lookup_as_struct(
        rows, F.col("lane"), range_offsets, "start"
    ).withColumns(
        {
            "number": F.row_number().over(range_window),
            "offset": F.col("start.offset")
            + F.sum("size").over(range_window)
            - F.col("size"),
            "source_size": F.col("start.source_size"),
            "target": F.col("start.target"),
        }
    )
    return MixPlan(with_offsets, blocks, block_words, settings.max_epochs)


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``cap`` and ``target`` using water-filling.

    Sources reach their caps in order of cap per unit weight. Capping each prefix of that order gives a fill level
    (words per unit weight) for the remaining sources, and redistribution converges at the highest of these levels.
    """
    cap, weight = F.col("cap"), F.col("weight")
    with_caps = sources.withColumn("cap", F.col("source_size") * settings.max_epochs)
    budget = settings.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    totals = running_totals(
        with_caps.filter(weight > 0), [], [cap / weight, "origin"], ["cap", "weight"]
    )
    fill_level = (budget - F.col("cap_through") + cap) / (
        F.col("weight_total") - F.col("weight_through") + weight
    )
    return with_caps.withColumn(
        "target",
        F.least(cap, weight * (totals.agg(F.max(fill_level)).first()[0] or 0.0)),
    )


def _allocate_blocks(
    sources: DataFrame, settings: MixSettings
) -> tuple[DataFrame, int]:
    """Return the blocks allocated to each source, with their shards, and the block size in words."""
    target, cap, target_blocks, max_blocks, block_index = map(
        F.col, ("target", "cap", "votes", "ring", "seat")
    )
    num_sources, mean_target = sources.agg(F.count("*"), F.avg(target)).first()
    block_words = settings.block_words or max(
        int((mean_target or 0) / settings.blocks_per_source), 1
    )

    # A capped source requests all its blocks, even the partial last one, so that a tiny source is not rounded to zero.
    requests = sources.withColumn("ring", F.ceil(cap / block_words))
    requests = requests.withColumn(
        "votes", F.when(target >= cap, max_blocks).otherwise(target / block_words)
    )
    total_blocks = round(
        requests.agg(F.sum(target_blocks.cast("decimal(28, 6)"))).first()[0] or 0
    )
    # Rounding shifts each source by at most half a block, which bounds how many of its quotients can be selected.
    num_quotients = F.least(
        max_blocks, F.ceil(target_blocks * (1 + num_sources / max(total_blocks, 1))) + 1
    )
    quotients = replicate_rows(
        requests.select("origin", max_blocks, target_blocks),
        "origin",
        num_quotients,
        "seat",
    )
    ranked = with_positions(
        quotients, [], [(target_blocks / (2 * block_index + 1)).desc(), "origin"]
    )

    block = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "origin"), max_blocks) + block_index
    ) % max_blocks
    shard = floor_div(
        (F.col("position") - 1) * settings.shards, max(total_blocks, 1)
    ).cast("int")
    allocated = ranked.filter(F.col("position") <= total_blocks)
    return (
        allocated.select(
            record(origin=F.col("origin"), block=block).alias("key"),
            shard.alias("shard"),
        ),
        block_words,
    )
