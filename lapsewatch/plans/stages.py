"""The production pipeline: ingestion, feature engineering, training and scoring.

Stages share only the settings and stored tables, so each can be run or rerun independently.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.registry import ModelRegistry, new_run_id
from lapsewatch.plans.features import build_master, read_measures
from lapsewatch.plans.ingestion import delivery_from_line_table
from lapsewatch.plans.training import build_scoring_inputs, save_final_model, train
from lapsewatch.settings import ModelSettings, Settings
from lapsewatch.sources.delivery import feed_from_folder, read_line_table
from lapsewatch.sources.ingest import ConvertedFeed, Delivery, ingest
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import (
    FEEDS,
    MissingTableError,
    require_finished,
    create_small_dataframe,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

# One (item name, row count, AUC) tuple per item that a stage reports.
StageReport = list[tuple[str, int | None, float | None]]

SCORING_FEEDS = ("members", "payments", "user_logs")


def ingest_stage(spark: SparkSession, settings: Settings) -> StageReport:
    """Convert the delivered feeds to Parquet. A missing feed is reported with 0 rows written."""
    converted = _ingest(spark, settings, settings.processed_dir, FEEDS)
    return [
        (feed, converted[feed].table.count() if feed in converted else 0, None)
        for feed in FEEDS
    ]


def features_stage(spark: SparkSession, settings: Settings) -> StageReport:
    """Build the master table from the ingested tables."""
    _require_ingested(spark, settings, FEEDS)
    _, row_count = build_master(
        spark,
        settings.processed_dir,
        settings.master_path,
        settings.strict,
        settings.extra_columns,
    )
    return [("master", row_count, None)]


def train_stage(spark: SparkSession, settings: Settings) -> StageReport:
    """Cross-validate, refit and save the model, then promote it to production."""
    run = train(
        settings.master_path, ModelRegistry(spark, settings.model_dir), settings.model
    )
    fold_results = [
        (f"fold_{fold}", None, auc) for fold, auc in enumerate(run.fold_aucs, start=1)
    ]
    return [*fold_results, ("mean", run.input_rows, run.mean_auc)]


def score_stage(spark: SparkSession, settings: Settings) -> StageReport:
    """Score every ingested member with the production model, without refitting."""
    _require_ingested(spark, settings, SCORING_FEEDS)
    model = ModelRegistry(spark, settings.model_dir).production_model()
    measures = read_measures(spark, settings.processed_dir)
    scores = model.score(
        build_scoring_inputs(
            spark, settings.processed_dir, measures, settings.extra_columns
        ),
        "msno",
    )
    return [
        (
            "scores",
            write_table(scores, table_path(settings.final_dir, "scores")).count(),
            None,
        )
    ]


def score_delivery(spark: SparkSession, settings: Settings) -> DataFrame:
    """Ingest the delivery separately from the training tables, and score its members with the production model.

    No labels are required and nothing is refitted. The scores overwrite the model's ``run_id`` partition of
    ``delivery_scores``. ``unseen_levels`` flags profiles with categorical values not seen during training.
    """
    registry = ModelRegistry(spark, settings.model_dir)
    store_dir = f"{settings.final_dir}/delivery"
    run_id = registry.production_run()
    model = registry.production_model(run_id)
    if missing := sorted(
        set(SCORING_FEEDS) - set(_ingest(spark, settings, store_dir, SCORING_FEEDS))
    ):
        raise MissingTableError(f"The delivery has no files for the feeds {missing}.")
    inputs = build_scoring_inputs(
        spark, store_dir, read_measures(spark, store_dir), settings.extra_columns
    )
    features = model.deriver.transform(inputs).withColumn(
        "unseen_levels", model.unseen_levels()
    )
    scores = model.score(
        features,
        "msno",
        "bd",
        "days_since_last_transaction",
        "active_days",
        "unseen_levels",
    )
    return write_table(
        scores, f"{table_path(settings.final_dir, 'delivery_scores')}/run_id={run_id}"
    )


def delivery_stage(spark: SparkSession, settings: Settings) -> StageReport:
    """Ingest and score a new CSV delivery in a single stage."""
    return [("delivery_scores", score_delivery(spark, settings).count(), None)]


STAGES = {
    "ingest": ingest_stage,
    "features": features_stage,
    "train": train_stage,
    "score": score_stage,
    "score-delivery": delivery_stage,
}
STEPS = {
    "all": ("ingest", "features", "train"),
    **{stage: (stage,) for stage in STAGES},
}


def run_stages(spark: SparkSession, settings: Settings, step: str = "all") -> DataFrame:
    """Run one stage, or ingest, features and train in sequence, and report what each produced.

    If a stage fails, log its name and re-raise the error without running the remaining stages.
    """
    if step not in STEPS:
        raise ValueError(f"Unknown step {step!r}; the steps are {list(STEPS)}.")
    rows = []
    for stage in STEPS[step]:
        log.info("Starting stage %s.", stage)
        try:
            rows += [(stage, *item) for item in STAGES[stage](spark, settings)]
        except Exception as error:
            log.error("Stage %s failed: %s", stage, error)
            raise
    return create_small_dataframe(
        spark, rows, "stage string, item string, row_count bigint, auc double"
    )


def churn_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the pipeline from the raw delivery in ``csv_lines`` to a saved model, and report each stage's results."""
    root_dir = output_dir or new_scratch_path(spark, "end-to-end")
    return run_stages(
        spark,
        Settings.under(
            root_dir, line_table=table_path(data_dir, "csv_lines"), model=settings
        ),
    )


def score_new_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and save the model on the stored tables, then score the members of the raw delivery in ``csv_lines``."""
    root_dir = output_dir or new_scratch_path(spark, "delivery")
    scoring_settings = Settings.under(
        root_dir, line_table=table_path(data_dir, "csv_lines")
    )
    registry = ModelRegistry(spark, scoring_settings.model_dir)
    run_id = new_run_id()
    save_final_model(spark, data_dir, registry.model_path(run_id), settings)
    registry.promote(run_id)
    return score_delivery(spark, scoring_settings)


def _ingest(
    spark: SparkSession, settings: Settings, store_dir: str, feeds: tuple[str, ...]
) -> dict[str, ConvertedFeed]:
    delivery = _resolve_delivery(spark, settings)
    return ingest(
        spark,
        delivery,
        store_dir,
        feeds,
        settings.strict,
        settings.text_columns,
        settings.extra_columns,
    )


def _resolve_delivery(spark: SparkSession, settings: Settings) -> Delivery:
    if settings.line_table:
        return delivery_from_line_table(
            read_line_table(spark, settings.line_table), settings.max_columns
        )
    return lambda feed: feed_from_folder(
        spark, settings.raw_dir, settings.files.get(feed, feed), settings.max_columns
    )


def _require_ingested(
    spark: SparkSession, settings: Settings, feeds: tuple[str, ...]
) -> None:
    for feed in feeds:
        require_finished(
            spark, table_path(settings.processed_dir, feed), made_by="ingest"
        )
