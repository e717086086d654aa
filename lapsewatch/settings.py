"""Path, file name and model settings, with defaults and TOML loading."""

import math
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace

from lapsewatch.functions.csv_fields import TEXT_COLUMNS
from lapsewatch.sources.delivery import MAX_COLUMNS
from lapsewatch.sources.tables import FEEDS, table_path


@dataclass(frozen=True)
class ModelSettings:
    """Training and validation settings for the churn classifier.

    Each tree is trained on a random ``row_fraction`` of the rows, and each split considers a random
    ``feature_fraction`` of the features. A split must reduce the residual variance by at least ``min_split_gain``.
    """

    n_estimators: int = 1000
    learning_rate: float = 0.05
    num_leaves: int = 31
    max_depth: int = -1
    max_bins: int = 255
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_split_gain: float = 0.0
    random_state: int = 42
    folds: int = 5
    label: str = "is_churn"
    unused_columns: Sequence[str] = (
        "msno",
        "transaction_date",
        "membership_expire_date",
        "date",
    )

    def __post_init__(self):
        minimums = {
            "n_estimators": 1,
            "num_leaves": 2,
            "max_depth": -1,
            "max_bins": 2,
            "min_leaf_rows": 1,
            "folds": 2,
        }
        for name, minimum in minimums.items():
            if not isinstance(value := getattr(self, name), int) or value < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum} and whole, not {value!r}."
                )
        for name in ("learning_rate", "row_fraction", "feature_fraction"):
            if (
                not isinstance(value := getattr(self, name), int | float)
                or not 0 < value <= 1
            ):
                raise ValueError(
                    f"{name} must be above 0 and at most 1, not {value!r}."
                )
        if (
            not isinstance(self.min_split_gain, int | float)
            or not self.min_split_gain >= 0
        ):
            raise ValueError(
                f"min_split_gain must be at least 0, not {self.min_split_gain!r}."
            )
        if isinstance(self.unused_columns, str):
            raise ValueError("unused_columns must be a list of names.")

    def changed(self, overrides: Mapping[str, object]) -> "ModelSettings":
        """Return a copy with ``overrides`` applied. Raise ValueError for unknown names or invalid values."""
        known = [setting.name for setting in fields(self)]
        if unknown := sorted(set(overrides) - set(known)):
            raise ValueError(
                f"Unknown model settings {unknown}; the settings are {known}."
            )
        return replace(self, **_lists_to_tuples(overrides))

    @property
    def tree_depth(self) -> int:
        """The depth needed for ``num_leaves`` leaves, capped at ``max_depth`` if that is positive.

        Spark grows trees level by level, so tree size is controlled by depth.
        """
        depth = math.ceil(math.log2(self.num_leaves))
        return min(depth, self.max_depth) if self.max_depth > 0 else depth


# Model setting overrides for each named training experiment.
EXPERIMENTS = {
    "base": {},
    "rows": {"row_fraction": 0.5},
    "features": {"feature_fraction": 0.5},
    "lean": {
        "min_split_gain": 0.01,
        "folds": 3,
        "unused_columns": [*ModelSettings.unused_columns, "bd", "gender"],
    },
}


@dataclass(frozen=True)
class Settings:
    """Configuration for the ingest, feature and training steps.

    Input is read from ``raw_dir``. ``files`` maps a feed to a file, directory or glob pattern there; the default
    is the directory named after the feed. If ``line_table`` is set, input is read from that table instead. With
    ``extra_columns``, ingest infers the types of undeclared columns, and those in the label and profile tables
    become model features. A feed with more than ``max_columns`` distinct header names is rejected as headerless.
    """

    raw_dir: str = "data/raw"
    processed_dir: str = "data/processed"
    final_dir: str = "data/final"
    model_dir: str = "models"
    files: Mapping[str, str] = field(default_factory=dict)
    line_table: str | None = None
    text_columns: Sequence[str] = TEXT_COLUMNS
    master_name: str = "master_features"
    strict: bool = False
    extra_columns: bool = False
    max_columns: int = MAX_COLUMNS
    model: ModelSettings = ModelSettings()
    experiments: Mapping[str, Mapping[str, object]] = field(
        default_factory=EXPERIMENTS.copy
    )

    def __post_init__(self):
        if unknown := sorted(set(self.files) - set(FEEDS)):
            raise ValueError(f"Unknown feeds {unknown}; the feeds are {list(FEEDS)}.")

    @classmethod
    def under(cls, root: str, **overrides) -> "Settings":
        """Create settings with all four directories under ``root``."""
        directories = {
            f"{name}_dir": f"{root}/{name}"
            for name in ("raw", "processed", "final", "model")
        }
        return cls(**{**directories, **overrides})

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a local TOML file. Omitted keys use their defaults; unknown keys raise an error."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        model = ModelSettings().changed(values.pop("model", {}))
        return cls(**_lists_to_tuples(values), model=model)

    @property
    def master_path(self) -> str:
        """The path of the master table."""
        return table_path(self.final_dir, self.master_name)


def _lists_to_tuples(values: Mapping) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in values.items()
    }
