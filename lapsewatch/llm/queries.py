"""Standalone jobs that each apply one operator to a table in a data directory and return row-level results."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.chat import format_conversations, extract_loss_text, parse_turns
from lapsewatch.llm.decontamination import find_contamination
from lapsewatch.llm.language import fit_language_model, identify_language
from lapsewatch.llm.mixing import assign_cyclic_weights, mix_sources
from lapsewatch.llm.near_duplicates import SimilaritySettings, group_near_duplicates
from lapsewatch.llm.quality_model import fit_quality_model, score_quality
from lapsewatch.llm.quality_rules import apply_quality_rules
from lapsewatch.llm.secret_scan import KINDS, PATTERNS, find_secrets
from lapsewatch.llm.sharding import assign_shards, stored_size
from lapsewatch.llm.warc import read_warc, write_warc
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import table_path

SQL_FOLDER = Path(__file__).parent / "sql"
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and report the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one of five folds held out, and score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fold = _fold(5)
    model = fit_quality_model(docs, labels.filter(fold != 0))
    scored_df = score_quality(docs.select("doc_id", "text"), model)
    return scored_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weighted source mixture of 1.5 times the corpus size, and report per-document usage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        .usage()
        .drop("source")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as a training example with a loss mask, and validate its turn order."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def summarise_formatted(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return counts and hashes of the turns and the loss text."""
    parsed_df = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "learned": extract_loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in every document as ``kind:start:end``, with counts and a digest of the pattern matches.

    Spans cover the full match, so an assignment's span runs from the sensitive keyword to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def to_match_span(finding: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), finding["kind"])
        return F.struct(
            finding["match_start"].alias("start"),
            rank,
            *(finding[key].alias(key) for key in ("end", "kind")),
        )

    def format_spans(secrets: Column) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match_span))
        spans = F.transform(
            matches,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return find_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a three-word shingle similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilaritySettings(shingle_words=3, percent=85))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition and compression metrics for every document, and flag those that pass the quality rules."""
    evaluated_df = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "ratio", "reason"
    )


def shard_layout(spark: SparkSession, data_dir: str, law: str = "rows") -> DataFrame:
    """Assign every document to one of 40 shards along a Hilbert curve over language, source and length.

    ``grown_shard`` is null: adding a shard moves every boundary, so assignments are not stable under resharding.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        {"size": stored_size(), "text_crc32": checksum}
    )
    sharded_df = assign_shards(docs, law=law).withColumns(
        {"law": F.lit(law), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with one of four folds held out, and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = _fold(4)
    predictions_df = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(fold != 2))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def _fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id gets no fold, so it is in neither the training nor holdout set."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
