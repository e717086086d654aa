"""Rescoring subscribers as their profiles change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.models.classifier import ChurnModel
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.master import PROFILE_COLUMN_NAMES, join_measures
from lapsewatch.plans.features import read_measures
from lapsewatch.plans.training import save_final_model
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.batches import AppendTable
from lapsewatch.sources.storage import checkpoint, new_scratch_path
from lapsewatch.streaming.deduplication import deduplicate_stream
from lapsewatch.streaming.runtime import FILES_PER_BATCH, start, read_table_stream


def start_rescoring(
    updates: DataFrame,
    model_path: str,
    measures: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each profile change using the new profile and ``measures``, and append the result to ``folder/scores``."""
    spark = updates.sparkSession
    model = ChurnModel.load(spark, model_path)
    scores = AppendTable(spark, f"{folder}/scores")
    changes = updates.filter(F.col("msno").isNotNull() & ~F.col("is_deleted")).select(
        "update_id", "msno", *PROFILE_COLUMN_NAMES
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        profiles = checkpoint(batch_df)
        # Filter to this batch's subscribers first, so that a small batch does not shuffle the full measures table.
        batch_measures = lookup_join(
            measures, profiles.select("msno").distinct(), ["msno"]
        )
        scores.append(
            model.score(join_measures(profiles, batch_measures), "update_id", "msno"),
            batch_id,
        )

    return start(deduplicate_stream(changes), folder, score_batch, trigger_interval)


def read_streamed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read all scores written by the stream."""
    return AppendTable(spark, f"{folder}/scores").read(
        "update_id bigint, msno string, score double, prediction bigint"
    )


def stream_score_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    files_per_batch: int = FILES_PER_BATCH,
    updates_dir: str | None = None,
) -> DataFrame:
    """Fit and save the model, then rescore subscribers as their profile updates arrive.

    A run that resumes in ``output_dir`` reuses the model saved there, so all stored scores come from one model. Set
    ``updates_dir`` if the updates table is stored separately from the other tables.
    """
    folder = output_dir or new_scratch_path(spark, "rescoring")
    model_path = f"{folder}/model"
    if ChurnModel.is_saved(spark, model_path):
        measures = checkpoint(read_measures(spark, data_dir))
    else:
        measures = save_final_model(spark, data_dir, model_path, settings)
    updates = read_table_stream(
        spark, updates_dir or data_dir, "member_updates", files_per_batch
    )
    start_rescoring(updates, model_path, measures, folder).awaitTermination()
    return read_streamed_scores(spark, folder)
