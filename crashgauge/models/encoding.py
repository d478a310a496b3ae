"""Encode model input as feature vectors: weather indexing, one-hot encoding, assembly and scaling.

The vectors match those of a pipeline of ``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler`` and
``StandardScaler``. Here all four are fitted in one aggregation and applied in one compiled projection.
"""

import json
import math
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crashgauge.schema import MEASURES, NUMERIC_FEATURES
from crashgauge.sources.folders import read_text, write_text

WEATHER = "weather_group"


@dataclass(frozen=True)
class Slot:
    """One element of the feature vector. ``group`` is set only for one-hot weather slots."""

    feature: str
    mean: float
    deviation: float
    group: str | None = None

    @property
    def source(self) -> str:
        """The model column that the slot is derived from."""
        return self.feature if self.group is None else WEATHER

    def unscaled(self) -> Column:
        """Return the slot's value in its original units."""
        return (
            F.col(self.feature)
            if self.group is None
            else (F.col(WEATHER) == self.group).cast("double")
        )

    def scaled(self) -> Column:
        """Return the value divided by its standard deviation, without centring. A constant feature scales to 0."""
        return self.unscaled() / self.deviation if self.deviation else F.lit(0.0)


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted encoding: the training data's weather groups, most frequent first, and per-slot statistics."""

    groups: tuple[str, ...]
    group_sizes: tuple[int, ...]
    severe_count: int
    slots: tuple[Slot, ...]

    @property
    def row_count(self) -> int:
        """The number of training rows."""
        return sum(self.group_sizes)

    @property
    def severe_rate(self) -> float:
        """The fraction of training rows with label 1, or 0 if there are no rows."""
        return self.severe_count / max(self.row_count, 1)

    @property
    def has_both_labels(self) -> bool:
        """Whether the training data contains both mild and severe rows."""
        return 0 < self.severe_count < self.row_count

    @property
    def can_tell_labels_apart(self) -> bool:
        """Whether a classifier can be trained: both labels are present and at least one feature is not constant."""
        return self.has_both_labels and any(slot.deviation for slot in self.slots)

    def only(self, columns: Collection[str]) -> Self:
        """Return a copy of the encoding restricted to the given model columns."""
        return replace(
            self, slots=tuple(slot for slot in self.slots if slot.source in columns)
        )

    def weather_index(self) -> Column:
        """Return the zero-based index of the row's weather group. With k fitted groups, unseen groups map to k."""
        indices = (
            F.when(F.col(WEATHER) == group, index)
            for index, group in enumerate(self.groups)
        )
        return F.coalesce(*indices, F.lit(len(self.groups)))

    def array(self, scaled: bool = True) -> Column:
        """Return the slots as an array column. An unseen weather group is one-hot encoded as all zeros."""
        return F.array(
            *(slot.scaled() if scaled else slot.unscaled() for slot in self.slots)
        ).cast("array<double>")

    def vector(self) -> Column:
        """Return the scaled slots as an MLlib vector column named ``features``.

        The vector size is set in the metadata so that MLlib does not have to read a row to infer it.
        """
        return array_to_vector(self.array()).alias(
            "features", metadata={"ml_attr": {"num_attrs": len(self.slots)}}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoding to a folder, on its own or alongside its classifier."""
        write_text(spark, f"{folder}/encoding.json", json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved encoding from a folder."""
        fields = json.loads(read_text(spark, f"{folder}/encoding.json"))
        slots = tuple(Slot(**slot) for slot in fields["slots"])
        return cls(
            tuple(fields["groups"]),
            tuple(fields["group_sizes"]),
            fields["severe_count"],
            slots,
        )


def _numeric_slot(feature: str, groups: Sequence[Row]) -> Slot:
    """Build a slot from per-group moments, combining the within-group and between-group variance."""
    sizes = np.array([group["size"] for group in groups])
    means, variances, min_values, max_values = np.array(
        [group[feature] for group in groups]
    ).T
    if min_values.min() == max_values.max():
        return Slot(feature, float(min_values[0]), 0.0)
    mean = float(np.average(means, weights=sizes))
    sum_of_squares = sizes @ (variances + (means - mean) ** 2)
    return Slot(feature, mean, math.sqrt(sum_of_squares / (sizes.sum() - 1)))


def _weather_slot(group: Row, total: int) -> Slot:
    size = group["size"]
    stddev = (
        math.sqrt(size * (total - size) / (total * (total - 1)))
        if size < total
        else 0.0
    )
    return Slot(f"weather={group[WEATHER]}", size / total, stddev, group[WEATHER])


def fit_encoding(df: DataFrame) -> FeatureEncoding:
    """Fit the encoding on model input in one pass. Only one row per weather group is collected to the driver."""
    moments = (
        F.array(F.avg(name), F.var_pop(name), F.min(name), F.max(name)).alias(name)
        for name in NUMERIC_FEATURES
    )
    groups = (
        df.groupBy(WEATHER)
        .agg(F.count("*").alias("size"), F.sum("label").alias("severe"), *moments)
        .collect()
    )
    if not groups:
        return FeatureEncoding(
            (), (), 0, tuple(Slot(feature, 0.0, 0.0) for feature in NUMERIC_FEATURES)
        )

    groups.sort(key=lambda group: (-group["size"], group[WEATHER]))
    sizes = tuple(group["size"] for group in groups)
    total = sum(sizes)
    return FeatureEncoding(
        groups=tuple(group[WEATHER] for group in groups),
        group_sizes=sizes,
        severe_count=sum(group["severe"] for group in groups),
        slots=(
            *(_numeric_slot(feature, groups) for feature in MEASURES.values()),
            *(_weather_slot(group, total) for group in groups),
            _numeric_slot("duration_minutes", groups),
        ),
    )
