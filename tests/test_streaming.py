"""Streaming jobs produce correct tables despite out-of-order input and mid-batch failures."""

import os
import random
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.jobs import JOBS
from lapsewatch.models.classifier import ChurnModel
from lapsewatch.operators.master import join_measures
from lapsewatch.plans.features import read_measures
from lapsewatch.settings import ModelSettings
from lapsewatch.sources import batches
from lapsewatch.sources.tables import read_table
from lapsewatch.statements import load_statement
from lapsewatch.streaming import activity, alerts, csv_logs, scoring, sessions
from lapsewatch.streaming.runtime import start, read_folder_stream, read_table_stream
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows_to_dicts,
    write_files,
    write_rows,
)

# Each streaming job's input tables, and whether it writes batch commit markers.
STREAMS = {
    "stream_usage_features": (["user_logs"], True),
    "stream_inactivity_alerts": (["user_logs"], True),
    "stream_daily_activity": (["user_logs"], True),
    "stream_subscription_state": (["payments"], True),
    "stream_listening_sessions": (["play_events"], True),
    "stream_unique_payments": (["payments"], False),
    "stream_listening_after_cancel": (["payments", "user_logs"], False),
}


def write_input_batch(data_dir, tables, batch_index):
    """Append a third of the edge-case rows to each table, in a file with an older mtime than the previous ones."""
    for table in tables:
        rows = make_edge_case_tables()[table]
        path = data_dir / f"{table}.parquet" / f"{batch_index}.parquet"
        random.Random(1).shuffle(rows)
        write_rows(path, table, rows[batch_index::3])
        os.utime(path, (0, 1e9 - 1e7 * batch_index))


@contextmanager
def stopping_after(function_name):
    """Fail the streaming query in the block right after its first call to the named write function in `batches`."""
    original = getattr(batches, function_name)

    def write_then_fail(*args):
        original(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(batches, function_name, write_then_fail)
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_incremental_input_is_processed_exactly_once_across_restarts(
    spark, tmp_path, name
):
    tables, writes_commit_markers = STREAMS[name]

    def run_and_verify():
        result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "state"))
        assert_matches_sql(result_df, load_statement(name), str(tmp_path))

    for batch_index, fail_after in enumerate(
        [None, "write_table", writes_commit_markers and "write_text"]
    ):
        write_input_batch(tmp_path, tables, batch_index)
        if fail_after:
            with stopping_after(fail_after):
                run_and_verify()
        run_and_verify()


def test_incremental_scoring_uses_saved_model_across_restarts(
    spark, awkward_dir, tmp_path
):
    state_dir = str(tmp_path / "state")
    settings = ModelSettings(n_estimators=1, num_leaves=4, min_leaf_rows=2)

    def run_and_verify():
        streamed_df = scoring.stream_score_subscribers(
            spark, awkward_dir, state_dir, settings, updates_dir=str(tmp_path)
        )
        updates_df = read_table(spark, str(tmp_path), "member_updates").filter(
            "msno IS NOT NULL AND NOT is_deleted"
        )
        features_df = join_measures(
            updates_df.distinct(), read_measures(spark, awkward_dir)
        )
        assert_same_rows(
            streamed_df,
            ChurnModel.load(spark, f"{state_dir}/model").score(
                features_df, "update_id", "msno"
            ),
        )

    for batch_index in range(3):
        write_input_batch(tmp_path, ["member_updates"], batch_index)
        if batch_index == 1:
            with stopping_after("write_table"):
                run_and_verify()
        run_and_verify()


@pytest.mark.parametrize(
    "name, row",
    [
        ("stream_usage_features", {"date": 20240110}),
        ("stream_inactivity_alerts", {"date": 20240210}),
        ("stream_subscription_state", {"transaction_date": 20230505}),
        (
            "stream_listening_sessions",
            {"started_at": datetime(2024, 2, 29), "song_id": "s1"},
        ),
        ("stream_listening_after_cancel", {"date": 20240110}),
    ],
)
def test_single_row_batch_does_not_rewrite_existing_files(spark, tmp_path, name, row):
    tables = STREAMS[name][0]
    state_dir = tmp_path / "state"
    write_input_batch(tmp_path, tables, 0)
    JOBS[name](spark, str(tmp_path), str(state_dir))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in state_dir.rglob("part-*")
    }

    write_rows(
        tmp_path / f"{tables[-1]}.parquet" / "late.parquet",
        tables[-1],
        [{"msno": "u1", **row}],
    )
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path), str(state_dir)),
        load_statement(name),
        str(tmp_path),
    )
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}
    assert (
        0
        < sum(
            pq.read_metadata(path).num_rows
            for path in set(state_dir.rglob("part-*")) - set(mtimes_before)
        )
        <= 4
    )


@pytest.mark.parametrize("name", ["stream_usage_features", "stream_inactivity_alerts"])
def test_new_day_writes_only_subscribers_with_changed_results(spark, tmp_path, name):
    def ingest_and_count_written_rows(batch_index, *rows):
        files_before = set(tmp_path.rglob("part-*"))
        write_rows(
            tmp_path / "user_logs.parquet" / f"{batch_index}.parquet",
            "user_logs",
            rows_to_dicts("msno date", *rows),
        )
        result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "state"))
        assert_matches_sql(result_df, load_statement(name), str(tmp_path))
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("part-*")) - files_before
        )

    ingest_and_count_written_rows(0, ("undated", None))
    assert (
        ingest_and_count_written_rows(
            1, *((f"u{day}", 20240100 + day) for day in range(1, 31))
        )
        > 45
    )
    assert ingest_and_count_written_rows(2, ("u30", 20240131)) <= 4


def test_late_events_extend_and_merge_sessions(spark, tmp_path):
    def ingest_and_get_sessions(batch_index, *plays):
        rows = [
            ("a", datetime(2024, 3, 31, *time), song_id, 10) for time, song_id in plays
        ]
        path = tmp_path / "play_events.parquet" / f"{batch_index}.parquet"
        write_rows(
            path,
            "play_events",
            rows_to_dicts("msno started_at song_id secs_played", *rows),
        )
        session_rows = sorted(
            sessions.stream_listening_sessions(
                spark, str(tmp_path), str(tmp_path / "state")
            ).collect()
        )
        return [
            (f"{row.first_play:%X}-{row.last_play:%X}", *row[3:])
            for row in session_rows
        ]

    later_session = ("02:30:01-02:30:01", 1, 1, 10, True)
    initial_sessions = ingest_and_get_sessions(
        0, ((1, 30), "x"), ((2, 0), "y"), ((2, 30, 1), "x")
    )
    assert initial_sessions == [("01:30:00-02:00:00", 2, 2, 20, False), later_session]
    assert ingest_and_get_sessions(1, ((1, 0), None)) == [
        ("01:00:00-02:00:00", 3, 2, 30, False),
        later_session,
    ]
    assert ingest_and_get_sessions(2, ((2, 0, 1), "y")) == [
        ("01:00:00-02:30:01", 5, 2, 50, True)
    ]


def test_state_row_count_scales_with_sessions_not_plays(spark, tmp_path):
    rows = [
        (msno, datetime(2024, 3, 1, n // 60, n % 60), f"s{n}")
        for msno in "ab"
        for n in range(200)
    ]
    write_rows(
        tmp_path / "play_events.parquet",
        "play_events",
        rows_to_dicts("msno started_at song_id", *rows),
    )
    sessions_df = sessions.stream_listening_sessions(
        spark, str(tmp_path), str(tmp_path / "state")
    )
    assert_same_rows(
        sessions_df.select("msno", "plays", "songs"), [("a", 200, 200), ("b", 200, 200)]
    )
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*")) == 4
    )


def test_songs_are_deduplicated_across_runs_months_and_batches(
    spark, tmp_path, monkeypatch, as_if_large
):
    def make_plays(msno, num_plays, num_songs):
        timestamps = (
            datetime(2024, 1, 31) + timedelta(minutes=10 * rng.randrange(288))
            for _ in range(num_plays)
        )
        return [
            (msno, timestamp, rng.choice([None, *map(str, range(num_songs))]), 1.5)
            for timestamp in timestamps
        ]

    monkeypatch.setattr(sessions, "_MAX_RUN_PLAYS", 5)
    rng = random.Random(1)
    input_batches = [
        make_plays("busy", 500, 300)
        + make_plays("calm", 40, 3)
        + make_plays("unnamed", 40, 0)
        for _ in range(3)
    ]
    for batch_index, rows in enumerate([*input_batches, make_plays(None, 1, 1)]):
        path = tmp_path / "play_events.parquet" / f"{batch_index}.parquet"
        write_rows(
            path,
            "play_events",
            rows_to_dicts("msno started_at song_id secs_played", *rows),
        )
    sessions_df = sessions.stream_listening_sessions(
        spark, str(tmp_path), files_per_batch=1
    )
    assert_matches_sql(
        sessions_df, load_statement("stream_listening_sessions"), str(tmp_path)
    )


def test_session_stream_rejects_legacy_song_state_layout(spark, awkward_dir, tmp_path):
    (tmp_path / "songs").mkdir()
    with pytest.raises(ValueError, match="earlier layout"):
        sessions.stream_listening_sessions(spark, awkward_dir, str(tmp_path))


def test_alert_is_triggered_by_other_subscribers_logs_then_closed_and_retracted(
    spark, tmp_path
):
    def ingest_and_get_alerts(batch_index, *rows):
        write_rows(
            tmp_path / "logs" / f"{batch_index}.parquet",
            "user_logs",
            rows_to_dicts("msno date", *rows),
        )
        logs_df = read_folder_stream(spark, str(tmp_path / "logs"), "user_logs")
        state_dir = str(tmp_path / "state")
        alerts.start_inactivity_alerts(logs_df, state_dir).awaitTermination()
        return [row[1:] for row in alerts.read_alerts(spark, state_dir).collect()]

    alert_dates = (date(2024, 1, 1), date(2024, 1, 15))
    assert ingest_and_get_alerts(0, ("a", 20240101), ("b", 20240114)) == []
    assert ingest_and_get_alerts(1, ("b", 20240115)) == [(*alert_dates, None, 14)]
    assert ingest_and_get_alerts(2, ("a", 20240120)) == [
        (*alert_dates, date(2024, 1, 20), 18)
    ]
    assert ingest_and_get_alerts(3, ("a", 20240110)) == []


def test_late_and_undated_rows_are_quarantined(spark, tmp_path):
    loaded_on = date(2024, 1, 9)
    rows = rows_to_dicts(
        "msno date loaded_on",
        ("a", 20240101, loaded_on),
        ("b", 20240102, loaded_on),
        ("c", 20240230, loaded_on),
    )
    write_rows(tmp_path / "logs" / "0.parquet", "user_logs", rows)
    logs_df = read_folder_stream(spark, str(tmp_path / "logs"), "user_logs")
    activity.start_daily_activity(logs_df, str(tmp_path)).awaitTermination()
    quarantined_df = spark.read.parquet(f"{tmp_path}/set_aside").select(
        "msno", "reason"
    )
    assert_same_rows(quarantined_df, [("a", "too_late"), ("c", "undated")])


def test_each_csv_file_is_ingested_exactly_once_using_its_own_header(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    state_dir = str(tmp_path / "state")

    def run_ingest():
        csv_logs.start_csv_ingest(
            spark, str(landing_dir), state_dir, files_per_batch=1
        ).awaitTermination()

    # The malformed lines are synthetic test data.
    write_files(
        landing_dir,
        {"a.csv": ["msno,num_100,total_secs", "a,1,2.5", "a,1,2.5", "b,x,1"]},
    )
    run_ingest()
    write_files(
        landing_dir,
        {
            "day 2/b.csv": ["TOTAL_SECS,msno,file_name", "4,A,1", "1,a,1", '"open'],
            "c.csv": ["msno"],
        },
    )
    with stopping_after("write_table"):
        run_ingest()
    run_ingest()
    expected = [
        ("a.csv", 2, 1, 1, 2, 5),
        ("day 2/b.csv", 2, 1, 2, 0, 5),
        ("c.csv", 0, 0, 0, 0, 0),
    ]
    assert_same_rows(csv_logs.summarize_ingested_files(spark, state_dir), expected)


def test_single_file_and_partitioned_tables_are_streamed_in_place(
    spark, tiny_dir, tmp_path
):
    def collect_micro_batches(data_dir, state_subdir):
        micro_batches = []
        stream_df = read_table_stream(spark, data_dir, "user_logs", files_per_batch=2)
        start(
            stream_df,
            str(tmp_path / state_subdir),
            lambda batch_df, _: micro_batches.append(batch_df.collect()),
        ).awaitTermination()
        return micro_batches

    logs_df = read_table(spark, tiny_dir, "user_logs")
    assert [len(batch) for batch in collect_micro_batches(tiny_dir, "single")] == [
        logs_df.count()
    ]
    filtered_df = logs_df.filter(
        "loaded_on BETWEEN '2024-02-01' AND '2024-02-05'"
    ).select("msno", "date", "loaded_on")
    filtered_df.coalesce(1).write.partitionBy("loaded_on").parquet(
        f"{tmp_path}/user_logs.parquet"
    )
    micro_batches = collect_micro_batches(str(tmp_path), "partitioned")
    assert len(micro_batches) == 3
    assert_same_rows(
        [(row.msno, row.loaded_on) for batch in micro_batches for row in batch],
        filtered_df.drop("date"),
    )
