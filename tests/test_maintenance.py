"""Incremental tables match a full rebuild regardless of how batches are split, ordered or replayed."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lapsewatch.plans import maintenance
from lapsewatch.plans.features import point_in_time_features
from lapsewatch.sources import batches
from lapsewatch.sources.batches import (
    AppendTable,
    DatePartitionedTable,
    CommitLog,
    VersionedTables,
    UpsertTable,
)
from lapsewatch.sources.tables import (
    FEEDS,
    MissingTableError,
    read_tables,
    create_small_dataframe,
)
from lapsewatch.statements import load_statement
from lapsewatch.streaming.activity import stream_daily_activity
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_input_dataframe,
    rows_to_dicts,
    write_tables,
)


def test_replayed_batch_overwrites_only_its_own_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"))
    assert table.read("id bigint").isEmpty()
    for batch_id, batch_df in (
        (0, spark.range(2)),
        (1, spark.range(5, 9)),
        (1, spark.range(5, 6)),
    ):
        table.append(batch_df, batch_id)
    assert_same_rows(table.read("id bigint"), [(0,), (1,), (5,)])
    assert_same_rows(table.read("id bigint", before=1), [(0,), (1,)])


def test_commit_log_counts_commits(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for commit_id in range(18):
        assert commit_log.count() == commit_id
        commit_log.finish(commit_id, "done")


def test_upserts_and_deletes_survive_compaction_and_directory_reuse(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_PIECES", 2)
    table, expected = (
        UpsertTable(spark, str(tmp_path), "id long, value long", ["id"]),
        {},
    )
    for batch_id, (upsert_key, delete_key) in enumerate(
        [(9, 9), (1, 5), (2, 1), (1, 5), (2, 2), (3, 2), (4, 5)]
    ):
        expected = {
            **{key: value for key, value in expected.items() if key != delete_key},
            upsert_key: batch_id,
        }
        upsert_args = (
            create_small_dataframe(spark, [(upsert_key, batch_id)], table.schema),
            batch_id,
            spark.range(delete_key, delete_key + 1),
        )
        assert table.upsert(*upsert_args) and not table.upsert(*upsert_args)
        assert_same_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("piece-*"))) == 4


def test_date_partitioned_table_reads_only_requested_months_and_days(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    df = spark.range(90).selectExpr("date '2024-01-01' + int(id) AS day")
    for batch_id in (0, 1, 1):
        table.append(df, batch_id)
    days = [date(2024, 1, 2), date(2024, 3, 4)]
    assert_same_rows(table.read(df.schema, days), [(day,) for day in days * 2])
    assert_same_rows(table.read(df.schema, days, before=1), [(day,) for day in days])
    assert not any(
        "2024-02" in path for path in table.read(df.schema, days).inputFiles()
    )


def test_interrupted_batch_leaves_previous_version_current(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))

    def increment(revision):
        revision.merge(
            "sum", spark.range(1, 2), lambda df: df.agg(F.sum("id").alias("id"))
        )

    def increment_and_fail(revision):
        increment(revision)
        raise InterruptedError

    with pytest.raises(MissingTableError):
        store.read("sum")
    assert store.apply("2024/01: first", increment) and not store.apply(
        "2024/01: first", increment
    )
    with pytest.raises(InterruptedError):
        store.apply("second", increment_and_fail)
    assert store.read("sum").first().id == 1
    assert store.apply("second", increment) and store.apply("third", increment)
    assert store.read("sum").first().id == 3


def test_master_refresh_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    labels, members, payments, logs = read_tables(spark, awkward_dir, *FEEDS)
    is_recent = "loaded_on >= date '2024-03-12'"
    for predicate in (is_recent, "false", f"NOT {is_recent}", is_recent):
        maintenance.refresh_master(
            store,
            predicate,
            labels,
            members,
            payments.filter(predicate),
            logs.filter(predicate),
        )
    assert_matches_sql(
        store.read("master"), load_statement("master_features"), awkward_dir
    )
    assert (
        store.read("usage_parts").groupBy("msno").count().agg(F.max("count")).first()[0]
        <= 18
    )


def test_incremental_refresh_adds_new_rows_once_regardless_of_cutoffs(spark, tmp_path):
    def refresh_total_payment(load_dates, cutoffs):
        payments = rows_to_dicts(
            "msno actual_amount_paid loaded_on",
            *(("a", 100, day) for day in load_dates),
        )
        data_dir = write_tables(
            tmp_path / "data",
            train=rows_to_dicts("msno is_churn", ("a", 0)),
            payments=payments,
        )
        return (
            maintenance.refresh_master_incrementally(
                spark, data_dir, str(tmp_path), cutoffs
            )
            .first()
            .total_payment
        )

    april = date(2024, 4, 10)
    may = date(2024, 5, 10)
    cutoffs = [date(2024, 4, 1)]
    assert refresh_total_payment([april], cutoffs) == 100
    assert refresh_total_payment([april, may], cutoffs) == 200
    assert refresh_total_payment([april, may], [*cutoffs, date(2024, 5, 1)]) == 200
    assert refresh_total_payment([april, may, may, None], [date(2024, 6, 1)]) == 400


def test_late_logs_load_by_event_date_without_rewriting_existing_files(spark, tmp_path):
    january_logs = create_input_dataframe(
        spark,
        "user_logs",
        rows_to_dicts("msno date", ("a", 20240130), ("a", 20240131), ("a", 0)),
    )
    february_logs = create_input_dataframe(
        spark,
        "user_logs",
        rows_to_dicts("msno date", ("b", 20240131), ("b", 20240131), ("b", None)),
    )
    maintenance.load_log_batch(january_logs, "2024-01", str(tmp_path))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
    }
    for _ in range(2):
        maintenance.load_log_batch(february_logs, "2024-02", str(tmp_path))

    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }
    daily_counts = (
        maintenance.read_logs_by_day(spark, str(tmp_path)).groupBy("log_date").count()
    )
    assert_same_rows(daily_counts, [(date(2024, 1, 30), 1), (date(2024, 1, 31), 3)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/undated_logs.parquet").select("msno"),
        [("a",), ("b",)],
    )


def test_rows_with_null_load_date_are_preserved(spark, tmp_path):
    logs = rows_to_dicts(
        "msno date loaded_on", ("a", 20240210, None), ("a", 20240211, date(2024, 2, 12))
    )
    data_dir = write_tables(
        tmp_path, train=rows_to_dicts("msno is_churn", ("a", 0)), user_logs=logs
    )
    assert (
        maintenance.refresh_master_incrementally(spark, data_dir).first().active_days
        == 2
    )
    for job in (maintenance.load_logs_by_day, stream_daily_activity):
        assert [row.row_count for row in job(spark, data_dir).collect()] == [1, 1]
    assert [
        row.active_days
        for row in sorted(point_in_time_features(spark, data_dir).collect())
    ] == [0, 2, 2]


def test_stale_update_does_not_overwrite_or_undelete_profile(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    columns = "update_id msno changed_at is_deleted city"
    members = create_input_dataframe(
        spark,
        "members",
        rows_to_dicts("msno city", ("a", "1"), ("a", "2"), ("b", "1"), ("c", "1")),
    )
    march = datetime(2024, 3, 1)
    january = datetime(2024, 1, 1)
    latest_updates = rows_to_dicts(
        columns, (1, "a", march, False, "new"), (2, "b", march, True, None)
    )
    stale_updates = rows_to_dicts(
        columns, (3, "a", january, False, "old"), (4, "b", january, False, "old")
    )
    for batch_id, updates in (
        ("newer", latest_updates),
        ("older", stale_updates),
        ("newer again", latest_updates),
    ):
        maintenance.merge_profile_updates(
            store,
            batch_id,
            members,
            create_input_dataframe(spark, "member_updates", updates),
        )
        profiles = store.read("profiles").select("msno", "city", "update_id")
        assert_same_rows(profiles, [("a", "new", 1), ("c", "1", None)])
