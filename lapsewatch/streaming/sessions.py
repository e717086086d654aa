"""Sessionization of the play event stream.

Spark's session windows need a watermark, which drops late events, and process all of an account's events in one task.
Instead, events are shuffled once, by account and four-hour time slot, and aggregated into partial sessions (``runs``).
These are merged by their time ranges and totals, so a late event can still extend a stored session or merge two.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.functions.cleaning import finite, sum_columns, total
from lapsewatch.operators.joins import bloom_prefilter, union_by_name
from lapsewatch.sources.batches import DatePartitionedTable, UpsertTable
from lapsewatch.sources.storage import checkpoint, exists, new_scratch_path
from lapsewatch.streaming.runtime import FILES_PER_BATCH, start, read_table_stream

_SESSION_GAP = "INTERVAL 30 MINUTES"
_SLOTS_PER_DAY = 6
# Caps the size of a partial session's song array, and sizes the hash buckets used to count a long session's songs.
_MAX_RUN_PLAYS = 20_000
_KEYS = ("msno", "first_play")
_SCHEMA = "msno string, first_play timestamp_ntz, last_play timestamp_ntz, plays long, songs long, total_secs double"


def start_listening_sessions(
    plays: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``folder/sessions`` incrementally. Each batch writes only the sessions it creates, extends or merges.

    Distinct counts are not additive, so song IDs are stored per partial session and reread only for merged sessions.
    """
    spark = plays.sparkSession
    if exists(spark, f"{folder}/songs"):
        raise ValueError(
            f"{folder} holds songs in an earlier layout. Rebuild the sessions in a new folder."
        )
    sessions_table = _session_table(spark, folder)
    partials_table = DatePartitionedTable(spark, f"{folder}/runs")

    def sessionize_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials = _build_partial_sessions(batch_df)
        partials_table.append(partials, batch_id)
        new_partials = partials_table.read_batch(partials.schema, batch_id).drop(
            "song_ids", "day"
        )
        existing = sessions_table.read(
            before=batch_id,
            narrow=lambda df: bloom_prefilter(df, new_partials, ["msno"]),
        )
        changed = checkpoint(
            _merge_changed_sessions(union_by_name([existing, new_partials]))
        )

        merged = changed.filter(F.col("pieces") > 1).drop("songs")
        session_slots = merged.withColumn(
            "slot",
            F.explode(F.sequence(_time_slot("first_play"), _time_slot("last_play"))),
        )
        dates = [
            row[0]
            for row in session_slots.select(_slot_to_date(F.col("slot")))
            .distinct()
            .collect()
        ]
        recounted = merged.join(
            _count_distinct_songs(
                session_slots, partials_table.read(partials.schema, dates)
            ),
            list(_KEYS),
            "left",
        )
        upserts = union_by_name(
            [changed.filter(F.col("pieces") == 1), recounted.fillna(0, "songs")]
        )
        superseded_keys = changed.select(
            "msno", F.explode("absorbed").alias("first_play")
        )
        sessions_table.upsert(
            upserts.drop("pieces", "absorbed"), batch_id, removed=superseded_keys
        )

    valid_plays = plays.dropna(subset=["msno", "started_at"]).withColumn(
        "slot", _time_slot("started_at")
    )
    return start(valid_plays, folder, sessionize_batch, trigger_interval)


def read_listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored sessions. ``is_open`` marks those ending within the session gap of the stream's latest event."""
    sessions = _session_table(spark, folder).read()
    max_event_time = sessions.agg(F.max("last_play")).scalar()
    return sessions.withColumn(
        "is_open", F.col("last_play") + F.expr(_SESSION_GAP) >= max_event_time
    )


def stream_listening_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize the play event stream, ending a session after more than 30 minutes of inactivity."""
    folder = output_dir or new_scratch_path(spark, "sessions")
    start_listening_sessions(
        read_table_stream(spark, data_dir, "play_events", files_per_batch), folder
    ).awaitTermination()
    return read_listening_sessions(spark, folder)


def _session_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/sessions", _SCHEMA, _KEYS)


def _time_slot(timestamp_col: str) -> Column:
    """Return a timestamp's slot index. It uses wall-clock time only, so it is independent of the time zone."""
    return F.expr(
        f"unix_date(date({timestamp_col})) * {_SLOTS_PER_DAY}L + hour({timestamp_col}) div {24 // _SLOTS_PER_DAY}"
    )


def _slot_to_date(slot: Column) -> Column:
    return F.date_from_unix_date(F.floor(slot / _SLOTS_PER_DAY).cast("int"))


def _build_partial_sessions(plays: DataFrame) -> DataFrame:
    """Aggregate plays into partial sessions per account and slot, splitting at session gaps and at the size cap."""
    window = Window.partitionBy("msno", "slot").orderBy("started_at")
    is_session_start = F.col("started_at") > F.lag("started_at").over(window) + F.expr(
        _SESSION_GAP
    )
    return (
        plays.withColumns(
            {
                "opens": is_session_start,
                "part": F.ceil(F.row_number().over(window) / _MAX_RUN_PLAYS),
            }
        )
        .withColumn("pauses", F.count_if("opens").over(window))
        .groupBy("msno", "slot", "pauses", "part")
        .agg(
            F.min("started_at").alias("first_play"),
            F.max("started_at").alias("last_play"),
            F.count("*").alias("plays"),
            total(finite("secs_played")).alias("total_secs"),
            F.collect_set("song_id").alias("song_ids"),
        )
        .withColumns(
            {
                "songs": F.size("song_ids").cast("long"),
                "day": _slot_to_date(F.col("slot")),
            }
        )
        .drop("pauses", "part")
    )


def _merge_changed_sessions(segments: DataFrame) -> DataFrame:
    """Merge stored sessions with new partial sessions (rows with a ``slot``), returning only sessions with new data.

    ``pieces`` counts the merged rows, and ``absorbed`` lists the start times of the superseded stored sessions.
    """
    window = Window.partitionBy("msno").orderBy("first_play", "last_play")
    previous_max_end = F.max("last_play").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("first_play") > previous_max_end + F.expr(_SESSION_GAP), F.lit(True)
    )
    is_superseded = F.col("slot").isNull() & (
        F.col("first_play") != F.col("session_start")
    )
    return (
        segments.withColumn(
            "session_start", F.when(is_session_start, F.col("first_play"))
        )
        .withColumn("session_start", F.max("session_start").over(window))
        .groupBy("msno", "session_start")
        .agg(
            F.max("last_play").alias("last_play"),
            *sum_columns("plays", "songs", "total_secs"),
            F.count("*").alias("pieces"),
            F.count("slot").alias("new_pieces"),
            F.collect_list(F.when(is_superseded, F.col("first_play"))).alias(
                "absorbed"
            ),
        )
        .filter(F.col("new_pieces") > 0)
        .drop("new_pieces")
        .withColumnRenamed("session_start", "first_play")
    )


def _count_distinct_songs(session_slots: DataFrame, partials: DataFrame) -> DataFrame:
    """Count distinct ``songs`` per session, given one row per session and slot. Sessions with no songs are omitted."""
    candidates = bloom_prefilter(partials, session_slots, ["msno", "slot"])
    songs = candidates.select(
        "msno", "slot", F.col("first_play").alias("run_start"), "song_ids"
    )
    hash_bucket = F.pmod(F.xxhash64("song_id"), F.ceil(F.col("plays") / _MAX_RUN_PLAYS))
    return (
        session_slots.join(songs, ["msno", "slot"])
        .filter(F.col("run_start").between(F.col("first_play"), F.col("last_play")))
        .withColumn("song_id", F.explode("song_ids"))
        .select(*_KEYS, hash_bucket.alias("share"), "song_id")
        .repartition(*_KEYS, "share")
        .distinct()
        .groupBy(*_KEYS)
        .agg(F.count("*").alias("songs"))
    )
