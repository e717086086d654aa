"""End-to-end tests of the production pipeline from CSV files to scores, including the CLI and settings file."""

import dataclasses
from pathlib import Path

import pytest

from lapsewatch.cli import main
from lapsewatch.jobs import JOBS
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.plans.features import read_measures
from lapsewatch.plans.stages import churn_end_to_end, run_stages, score_new_delivery
from lapsewatch.plans.training import build_scoring_inputs
from lapsewatch.settings import ModelSettings, Settings
from lapsewatch.sources.tables import MissingTableError
from lapsewatch.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    run_sql,
    write_files,
)

# Synthetic delivery in which all odd-numbered subscribers, and no others, cancel and churn.
DELIVERY_FILES = {
    "labels_v2.csv": ["msno,is_churn", *(f"u{n},{n % 2}" for n in range(20))],
    "members/a.csv": ["msno,city", *(f"u{n},1" for n in range(22))],
    "payments/a.csv": [
        "msno,transaction_date,is_cancel",
        *(f"u{n},20240301,{n % 2}" for n in range(22)),
    ],
    "user_logs/a.csv": ["msno,date,total_secs"],
}


def test_cli_runs_pipeline_from_csv_to_scores(spark, tmp_path, capsys):
    write_files(tmp_path / "raw", DELIVERY_FILES)
    dir_config = [
        f'{name}_dir = "{tmp_path / name}"'
        for name in ("raw", "processed", "final", "model")
    ]
    model_config = [
        "[model]",
        "n_estimators = 1",
        "num_leaves = 2",
        "min_leaf_rows = 2",
        "folds = 2",
    ]
    write_files(
        tmp_path,
        {
            "settings.toml": [
                *dir_config,
                "[files]",
                'train = "labels_*.csv"',
                *model_config,
            ]
        },
    )

    main(["run", "--settings", f"{tmp_path}/settings.toml"])
    assert "mean|       20| 1.0" in capsys.readouterr().out
    main(["run", "--settings", f"{tmp_path}/settings.toml", "--step", "score"])
    scores = spark.read.parquet(f"{tmp_path}/final/scores.parquet").select(
        "msno", "prediction"
    )
    assert_same_rows(scores, [(f"u{n}", n % 2) for n in range(22)])
    main(["report", "--settings", f"{tmp_path}/settings.toml"])
    assert "true_positives" in capsys.readouterr().out

    # A second synthetic delivery with an unseen city and no labels.
    new_delivery_files = {
        "members/a.csv": ["msno,city", "new,2"],
        "payments/a.csv": ["msno,is_cancel", "new,1"],
    }
    settings = Settings.under(
        str(tmp_path), raw_dir=write_files(tmp_path / "next", new_delivery_files)
    )
    with pytest.raises(MissingTableError, match="no files for the feeds .'user_logs'."):
        run_stages(spark, settings, "score-delivery")
    write_files(tmp_path / "next", {"user_logs/a.csv": ["msno"]})
    for _ in range(2):
        run_stages(spark, settings, "score-delivery")
    delivery_scores = spark.read.parquet(
        f"{tmp_path}/final/delivery_scores.parquet"
    ).drop("score")
    assert_same_rows(
        delivery_scores,
        [
            (
                "new",
                28,
                -1,
                0,
                1,
                1,
                ModelRegistry(spark, settings.model_dir).production_run(),
            )
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/processed/members.parquet").count() == 22


def test_new_delivery_is_scored_from_its_own_activity(spark, sample_dir, tmp_path):
    scores = score_new_delivery(
        spark, sample_dir, settings=ModelSettings(n_estimators=10)
    )
    settings = Settings.under(
        str(tmp_path), line_table=f"{sample_dir}/csv_lines.parquet"
    )
    with pytest.raises(FileNotFoundError, match="No model"):
        run_stages(spark, settings, "score-delivery")

    run_stages(spark, settings, "ingest")
    inputs = build_scoring_inputs(
        spark, settings.processed_dir, read_measures(spark, settings.processed_dir)
    )
    columns = ["msno", "days_since_last_transaction", "active_days"]
    assert_same_rows(scores.select(columns), inputs.select(columns))
    labelled_scores = scores.join(
        spark.read.parquet(f"{settings.processed_dir}/train.parquet"), "msno"
    )
    assert (
        0.72
        < pairwise_auc(labelled_scores.select("score", "is_churn").collect())
        < 0.98
    )


def test_end_to_end_mean_auc_is_in_expected_range(spark, large_dir):
    mean_row = (
        churn_end_to_end(spark, large_dir, settings=ModelSettings(n_estimators=2))
        .filter("item = 'mean'")
        .first()
    )
    assert mean_row.row_count > 1000 and 0.72 < mean_row.auc < 0.98


def test_extra_profile_columns_become_typed_features_when_enabled(spark, tmp_path):
    members = [
        "msno,device,Device.Count,bd",
        *(f"u{n},{'ab'[n % 2]},2,30" for n in range(20)),
        "u20,a,1,junk",
    ]
    write_files(tmp_path / "raw", {**DELIVERY_FILES, "members/a.csv": members})
    model_settings = ModelSettings(n_estimators=1, num_leaves=2, folds=2)
    settings = Settings.under(
        str(tmp_path),
        files={"train": "labels_v2.csv"},
        extra_columns=True,
        model=model_settings,
    )
    assert (
        run_stages(spark, settings).filter("item = 'members'").first().row_count == 20
    )
    saved_model = ModelRegistry(spark, settings.model_dir).production_model()
    assert (
        saved_model.encoder.levels["device"],
        saved_model.inputs["device_count"],
    ) == (["a", "b"], "double")
    assert run_stages(spark, settings, "score").first().row_count == 20


def test_cli_lists_jobs_and_writes_job_result(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    main(["job", "campaign_targets", "--data", tiny_dir, "--output", str(tmp_path)])
    result = spark.read.parquet(f"{tmp_path}/results/campaign_targets.parquet")
    assert_matches_sql(result, load_statement("campaign_targets"), tiny_dir)


def test_run_from_line_table_reports_every_stage(spark, tiny_dir, tmp_path):
    report = churn_end_to_end(
        spark, tiny_dir, str(tmp_path), ModelSettings(n_estimators=1)
    ).collect()
    _, expected_counts = run_sql(
        f"SELECT DISTINCT feed, row_count FROM ({load_statement('ingest_tables')})",
        tiny_dir,
    )
    assert_same_rows(
        [row[1:3] for row in report if row.stage == "ingest"], expected_counts
    )
    assert [row.item for row in report[4:]] == [
        "master",
        *(f"fold_{fold}" for fold in range(1, 6)),
        "mean",
    ]
    assert ModelRegistry(spark, f"{tmp_path}/model").production_run()


def test_feature_stage_overwrites_partial_output(spark, tmp_path):
    settings = Settings.under(str(tmp_path), files={"train": "labels_v2.csv"})
    write_files(tmp_path / "raw", DELIVERY_FILES)
    run_stages(spark, settings, "ingest")
    # Simulate an interrupted write with a truncated file.
    write_files(Path(settings.master_path), {"part-0.parquet": ["PAR1"]})
    with pytest.raises(MissingTableError, match="Run the features step first"):
        run_stages(spark, settings, "train")
    for _ in range(2):
        run_stages(
            spark, dataclasses.replace(settings, raw_dir=f"{tmp_path}/gone"), "features"
        )
        assert spark.read.parquet(settings.master_path).count() == 20


def test_failed_stage_is_logged_and_stops_downstream_stages(spark, tmp_path, caplog):
    with pytest.raises(
        MissingTableError, match="train.parquet is missing.*Run the ingest step first"
    ):
        run_stages(spark, Settings.under(str(tmp_path)))
    assert (
        "Feed members has no files" in caplog.text
        and "Stage features failed" in caplog.text
    )
    assert not (tmp_path / "model").exists()


def test_example_settings_match_defaults():
    example = Settings.from_toml(
        str(Path(__file__).parent.parent / "settings.example.toml")
    )
    assert dataclasses.replace(example, files={}) == Settings()
    assert (example.model.n_estimators, example.model.tree_depth) == (1000, 5)


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="Unknown feeds"):
        Settings(files={"transactions": "a.csv"})
    with pytest.raises(ValueError, match="folds must be at least 2"):
        ModelSettings(folds=1)
    with pytest.raises(ValueError, match="Unknown step"):
        run_stages(spark, Settings(), "deploy")
