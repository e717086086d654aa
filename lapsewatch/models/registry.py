"""File-based model registry: saved models, training run records and production promotion markers."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.classifier import ChurnModel
from lapsewatch.models.validation import mean_auc
from lapsewatch.operators.joins import union_by_name
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.storage import exists, list_names, write_text
from lapsewatch.sources.tables import (
    MissingTableError,
    read_table,
    create_small_dataframe,
    table_path,
    write_table,
)

CONFUSION_CELLS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def new_run_id() -> str:
    """Generate a unique run id."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Run:
    """A cross-validated training run. ``params`` and ``metrics`` are logged in addition to the standard entries."""

    run_id: str
    settings: ModelSettings
    input_rows: int
    fold_aucs: Sequence[float | None]
    params: Mapping[str, float | str | None] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)

    @property
    def mean_auc(self) -> float | None:
        """The unweighted mean of the fold AUCs."""
        return mean_auc(self.fold_aucs)

    def record(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter and metric, reporting the effective tree size rather than the requested one."""
        params = {
            "input_rows": self.input_rows,
            "n_estimators": self.settings.n_estimators,
            "learning_rate": self.settings.learning_rate,
            "num_leaves": 2**self.settings.tree_depth,
            "max_depth": self.settings.tree_depth,
            "objective": "binary",
            "metric": "auc",
            "importance_type": "gain",
            "n_jobs": -1,
            "random_state": self.settings.random_state,
            **self.params,
        }
        fold_metrics = {
            f"fold_{fold}_auc": auc for fold, auc in enumerate(self.fold_aucs, start=1)
        }
        metrics = {**fold_metrics, "mean_auc": self.mean_auc, **self.metrics}
        rows = [
            (
                self.run_id,
                kind,
                name,
                *((None, value) if isinstance(value, str) else (value, None)),
            )
            for kind, entries in (("param", params), ("metric", metrics))
            for name, value in entries.items()
        ]
        return create_small_dataframe(
            spark,
            rows,
            "run_id string, kind string, name string, number double, text string",
        )


@dataclass(frozen=True)
class ModelRegistry:
    """Stores each model in its own directory, so training never overwrites the production model."""

    spark: SparkSession
    folder: str

    def model_path(self, run_id: str) -> str:
        """Return the path of a run's saved model."""
        return f"{self.folder}/models/{run_id}"

    def record(self, *runs: Run) -> None:
        """Append runs to the run records table."""
        now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        self._append(
            union_by_name(run.record(self.spark) for run in runs)
            .withColumn("logged_at", now)
            .coalesce(1)
        )

    def save_diagnostics(
        self, run: Run, fold_metrics: Mapping[int, Row], model: ChurnModel
    ) -> None:
        """Save per-fold and overall validation metrics, plus feature importances, alongside a run's model."""
        sections = {
            f"fold_{fold}": ([fold], auc)
            for fold, auc in enumerate(run.fold_aucs, start=1)
        }
        rows = []
        for section, (folds, auc) in {
            **sections,
            "all": (list(fold_metrics), run.mean_auc),
        }.items():
            section_metrics = [
                fold_metrics[fold] for fold in folds if fold in fold_metrics
            ]
            counts = {
                cell: sum(metrics[cell] for metrics in section_metrics)
                for cell in CONFUSION_CELLS
            }
            pred_pos = counts["true_positives"] + counts["false_positives"]
            values = {
                **counts,
                "precision": counts["true_positives"] / pred_pos if pred_pos else None,
                "auc": auc,
            }
            rows += [(run.run_id, section, *entry) for entry in values.items()]
        rows += [
            (run.run_id, "importance", *row[:2])
            for row in model.importances(self.spark).collect()
        ]
        diagnostics = create_small_dataframe(
            self.spark, rows, "run_id string, section string, name string, value double"
        )
        write_table(
            diagnostics.coalesce(1),
            table_path(self.model_path(run.run_id), "diagnostics"),
        )

    def diagnostics(self, run_id: str) -> DataFrame:
        """Read a run's saved diagnostics, one ``value`` per ``section`` and ``name``, without refitting or scoring."""
        path = table_path(self.model_path(run_id), "diagnostics")
        if not exists(self.spark, f"{path}/_SUCCESS"):
            raise MissingTableError(
                f"The run {run_id} has no stored diagnostics in {self.folder}."
            )
        return self.spark.read.parquet(path)

    def start_from(self, records: DataFrame) -> None:
        """Seed the registry with historical run records, unless it already has records."""
        if not exists(self.spark, f"{table_path(self.folder, 'run_records')}/_SUCCESS"):
            self._append(records)

    def records(self) -> DataFrame:
        """Read all run records."""
        return read_table(self.spark, self.folder, "run_records")

    def promote(self, run_id: str) -> None:
        """Promote a run's model to production. Markers are numbered empty files, which rules out partial writes."""
        sequence_number = len(list_names(self.spark, f"{self.folder}/promotions"))
        write_text(
            self.spark, f"{self.folder}/promotions/{sequence_number:06d}-{run_id}", ""
        )

    def production_run(self) -> str | None:
        """Return the id of the most recently promoted run, if any."""
        markers = list_names(self.spark, f"{self.folder}/promotions")
        return markers[-1].partition("-")[2] if markers else None

    def production_model(self, run_id: str | None = None) -> ChurnModel:
        """Load the production model. Pass the id from :meth:`production_run` to pin it to that run."""
        run_id = run_id or self.production_run()
        if run_id is None:
            raise FileNotFoundError(
                f"No model in {self.folder} is in production. Run the train step first."
            )
        return ChurnModel.load(self.spark, self.model_path(run_id))

    def _append(self, records: DataFrame) -> None:
        records.write.parquet(
            table_path(self.folder, "run_records"), mode="append", compression="zstd"
        )
