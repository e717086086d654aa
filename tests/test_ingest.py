"""Tests for ingesting files from disk. All file contents, including corrupted ones, are synthetic."""

import gzip
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from lapsewatch.plans.ingestion import (
    infer_csv_schema,
    ingest_tables,
    delivery_from_line_table,
    quarantine_csv_lines,
    refresh_store,
)
from lapsewatch.plans.quality import validate_inputs
from lapsewatch.sources import delivery
from lapsewatch.sources.delivery import feed_from_folder, read_line_table
from lapsewatch.sources.ingest import RejectedLinesError, ingest
from lapsewatch.sources.records import FeedRecords
from lapsewatch.sources.tables import SchemaError
from lapsewatch.statements import load_statement
from tests.awkward import CSV_FILES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    files_to_line_rows,
    sql_settings,
    write_files,
    write_tables,
)


def write_folder_delivery(spark, delivery_dir, files):
    return partial(feed_from_folder, spark, write_files(delivery_dir, files))


def test_code_columns_stay_strings_and_null_tokens_become_null(spark, tmp_path):
    files = {
        "members/a.csv": ["MSNO, City ,bd", "u1,05,NA", '"u,""2""", 5 , 1e1 ', "u3"]
    }
    members_df = ingest(
        spark,
        write_folder_delivery(spark, tmp_path / "raw", files),
        f"{tmp_path}/store",
    )["members"].table
    assert members_df.dtypes == [
        ("msno", "string"),
        ("city", "string"),
        ("bd", "double"),
    ]
    assert_same_rows(
        members_df, [("u1", "05", None), ('u,"2"', " 5 ", 10), ("u3", None, None)]
    )
    part_file = next((tmp_path / "store" / "members.parquet").glob("*.parquet"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_reads_files_when_startup_config_is_set_on_running_session(spark, tmp_path):
    session = SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    files = write_folder_delivery(
        session, tmp_path, {"train/a.csv": ["msno,is_churn", "u1,1"]}
    )("train")
    assert_same_rows(FeedRecords(files).accepted(), [("u1", 1)])


def test_rejected_lines_report_first_reason_and_leftmost_invalid_column(
    spark, tmp_path
):
    lines = [
        "b,msno,a",
        '1,"open,2',
        "",
        "1,x,2",
        "x,x,x,x",
        "x,x,x",
        "1,x,x",
        "b,msno,a",
    ]
    records = FeedRecords(
        write_folder_delivery(spark, tmp_path, {"train/a.csv": lines})("train")
    )
    expected = [
        (2, "broken_quoting", None),
        (5, "too_many_fields", None),
        (6, "bad_number", "b"),
        (7, "bad_number", "a"),
        (8, "bad_number", "b"),
    ]
    assert_same_rows(
        records.rejected(),
        [("train/a.csv", *row, lines[row[0] - 1]) for row in expected],
    )
    assert_same_rows(records.accepted(), [(1, "x", 2)])


@pytest.mark.parametrize("common_layouts", [1, 3])
def test_ingestion_of_random_lines_matches_sql(
    spark, tmp_path, monkeypatch, common_layouts
):
    monkeypatch.setattr("lapsewatch.sources.records.COMMON_LAYOUTS", common_layouts)
    rng = random.Random(5)
    tokens = [
        ",",
        ",",
        ",",
        '"',
        '""',
        "1",
        "23",
        ".",
        "e",
        "-",
        " ",
        "NA",
        "nan",
        "x",
        "\t",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(6000)]
    files = {
        "train/a.csv": ["a,msno,b", *lines],
        "train/b.csv": ["msno,a,a", *lines],
        "train/c.csv": ["b", *lines],
    }
    data_dir = write_tables(tmp_path, csv_lines=files_to_line_rows(files))
    for job in (ingest_tables, quarantine_csv_lines, infer_csv_schema):
        assert_matches_sql(job(spark, data_dir), load_statement(job.__name__), data_dir)


def test_headers_allow_arbitrary_column_names(spark, tmp_path):
    files = {
        "train/a.csv": ['msno,,a.b,`c`,"d,e",line,file_name', "u,1,2,3,4,5,6", "u,x"]
    }
    data_dir = write_tables(tmp_path, csv_lines=files_to_line_rows(files))
    for job in (ingest_tables, quarantine_csv_lines):
        assert_matches_sql(job(spark, data_dir), load_statement(job.__name__), data_dir)


def test_file_and_line_table_sources_produce_same_tables(spark, awkward_dir, tmp_path):
    files = {name: lines for name, lines in CSV_FILES.items() if "/" in name}
    from_files = ingest(
        spark,
        write_folder_delivery(spark, tmp_path / "raw + 100%", files),
        f"{tmp_path}/a",
    )
    line_table = read_line_table(spark, f"{awkward_dir}/csv_lines.parquet")
    from_table = ingest(spark, delivery_from_line_table(line_table), f"{tmp_path}/b")
    assert (
        list(from_files)
        == list(from_table)
        == ["train", "members", "payments", "user_logs"]
    )
    for feed, result in from_files.items():
        assert_same_rows(result.table, from_table[feed].table)
        assert_same_rows(result.quarantine, from_table[feed].quarantine)


@pytest.mark.parametrize("broadcast_limit", [0, delivery.MAX_BROADCAST_INDEX_BYTES])
def test_line_numbers_are_correct_across_file_splits(
    spark, as_if_large, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(delivery, "MAX_BROADCAST_INDEX_BYTES", broadcast_limit)
    lines = [
        "msno,is_churn",
        *(f"u{n},{'bad' if n % 500 == 0 else n}" for n in range(2, 3001)),
    ]
    (tmp_path / "labels.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "labels.csv.gz").write_bytes(
        gzip.compress(b"IS_CHURN,msno\n7,zipped\n")
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        files = feed_from_folder(spark, str(tmp_path), "labels.*")
        assert files.index.count() > 5
        records = FeedRecords(files)
        assert sorted(row.line_no for row in records.rejected().collect()) == list(
            range(500, 3001, 500)
        )
        assert_same_rows(
            records.accepted(),
            [("zipped", 7), *((f"u{n}", n) for n in range(2, 3001) if n % 500)],
        )


def test_refresh_skips_missing_feeds_and_overwrites_delivered_feeds(spark, tmp_path):
    store_dir = f"{tmp_path}/store"
    initial_files = {
        "train/a.csv": ["msno", "a", "b"],
        "members/a.csv": ["msno", "a"],
        "payments/a.csv": ["msno", "a"],
    }
    ingest(
        spark,
        write_folder_delivery(spark, tmp_path / "first", initial_files),
        store_dir,
    )
    second_delivery = write_folder_delivery(
        spark,
        tmp_path / "second",
        {"train/a.csv": ["msno", "c"], "payments/a.csv": ["msno"]},
    )
    expected = [
        ("train", "converted", 2, 1),
        ("members", "skipped", 1, 1),
        ("payments", "converted", 1, 0),
        ("user_logs", "skipped", 0, 0),
    ]
    assert_same_rows(refresh_store(spark, second_delivery, store_dir), expected)
    assert all(
        row.rows_before == row.rows_after
        for row in refresh_store(spark, second_delivery, store_dir).collect()
    )


def test_strict_ingest_fails_before_overwriting_any_table(spark, tmp_path):
    files = {
        "train/a.csv": ["msno,is_churn", "a,1"],
        "payments/a.csv": ["msno,is_cancel", "a,no"],
    }
    with pytest.raises(RejectedLinesError, match="payments has 1 unreadable"):
        ingest(
            spark,
            write_folder_delivery(spark, tmp_path / "raw", files),
            f"{tmp_path}/store",
            strict=True,
        )
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["quarantine"]


def test_string_columns_are_configurable(spark, tmp_path):
    files = write_folder_delivery(
        spark, tmp_path, {"members/a.csv": ["msno,device", "a,phone"]}
    )("members")
    assert_same_rows(
        FeedRecords(files).inferred_types(),
        [("msno", 1, 1, 1, "string"), ("device", 1, 1, 1, "string")],
    )
    assert_same_rows(
        FeedRecords(files, ["msno", "device"]).accepted(), [("a", "phone")]
    )


def test_files_without_headers_raise_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="Do the files have headers"):
        write_folder_delivery(
            spark, tmp_path, {"train/a.csv": ["a,1"], "train/b.csv": ["b,0"]}
        )("train", max_columns=3)


def test_classified_lines_are_not_reread_or_revalidated(spark, tmp_path):
    original_settings = spark.conf.getAll
    files = write_folder_delivery(
        spark, tmp_path, {"train/a.csv": ["msno,is_churn", "a,1", "b,x"]}
    )("train")
    with FeedRecords(files).classified() as records:
        assert [row.line for row in records.rejected().collect()] == ["b,x"]
        write_files(tmp_path, {"train/a.csv": ["msno,is_churn", "c,x", "d,0"]})
        assert_same_rows(records.accepted(), [("a", 1)])
    assert not records.files.lines.storageLevel.useDisk
    assert (
        spark.conf.getAll == original_settings
        and "spark.sql.files.minPartitionNum" not in original_settings
    )


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    spark.range(1).selectExpr("id AS msno").write.parquet(
        f"{data_dir}/train.parquet", mode="overwrite"
    )
    with pytest.raises(
        SchemaError, match="train: msno is bigint, expected string; is_churn is absent"
    ):
        validate_inputs(spark, data_dir)
