"""Train MLlib logistic regression, linear SVM and random forest models on model input."""

import math
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Self

from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.models.classifiers import Forest, LinearModel, SeverityModel
from crashgauge.models.encoding import FeatureEncoding, fit_encoding
from crashgauge.operators.splits import ACCIDENT_KEY
from crashgauge.reporting import log
from crashgauge.schema import MODEL_COLUMNS
from crashgauge.session import (
    Result,
    checkpoint,
    map_concurrently,
    one_reducer_per_core,
)

LINEAR_MODELS = ("logistic", "svm")
STANDARD_MODELS = (*LINEAR_MODELS, "forest")

MAX_ITERATIONS = 100
TOLERANCE = 1e-6
FOREST_TREES = 100
FOREST_DEPTH = 5
FOREST_BINS = 32

# Target rows per training partition, subject to a cap on the number of tasks in one stage.
PARTITION_ROWS = 25_000
MAX_PARTITIONS = 100_000
# Very deep trees use partitions up to this many times larger, subject to a minimum task count.
DEEP_PARALLELISM_FACTOR = 16
MIN_DEEP_TASKS = 4
# Linear fits coalesce up to this many partitions into one task, subject to a minimum task count.
LINEAR_PARALLELISM_FACTOR = 32
MIN_LINEAR_TASKS = 24

# Log odds for a logistic model trained on a single class; large enough to saturate the sigmoid in double precision.
_SATURATED_MARGIN = 40.0
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Training data and the encoding fitted on exactly these rows. Can be shared across fits."""

    rows: DataFrame
    key: Sequence[str]
    encoding: FeatureEncoding
    _arranged: dict[int, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _arranging: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str] = ACCIDENT_KEY) -> Self:
        """Build a training set and fit its encoding.

        Training reads ``rows`` again, so they should be materialised or checkpointed.
        """
        return cls(rows.select(*key, *MODEL_COLUMNS), key, fit_encoding(rows))

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.encoding.row_count

    def only(self, columns: Collection[str]) -> Self:
        """Return a training set with the same rows and only the given model columns as features."""
        return replace(self, encoding=self.encoding.only(columns))

    def vectors(self) -> DataFrame:
        """Return ``label`` and ``features`` in the format MLlib expects."""
        label = (
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        return self.rows.select(label, self.encoding.vector())

    def partitions(self, depth: int = 0) -> int:
        """Return the partition count for trees of this depth. It depends on the row count, never on the cluster.

        Each MLlib task receives all trees being trained and sends statistics for every active node, however few rows
        it has. That overhead dominates when a tree level has more nodes than a partition has rows.
        """
        base_partitions = math.ceil(max(self.size, 1) / PARTITION_ROWS)
        size_factor = min(
            math.ceil(2 ** (depth - 1) / PARTITION_ROWS), DEEP_PARALLELISM_FACTOR
        )
        return min(
            base_partitions,
            max(math.ceil(base_partitions / size_factor), MIN_DEEP_TASKS),
            MAX_PARTITIONS,
        )

    def fills_cluster(self, depth: int = 0) -> bool:
        """Return whether the partition count for trees of this depth exceeds the number of cores."""
        return (
            self.partitions(depth)
            > self.rows.sparkSession.sparkContext.defaultParallelism
        )

    def arranged_vectors(self, depth: int = 0) -> DataFrame:
        """Return the vectors repartitioned and sorted by key, so that a fit is independent of the input's layout.

        Checkpointing lets a replacement executor reload its partitions and keeps the lineage out of each iteration's
        tasks. Fits with the same partition count share one checkpoint.
        """
        num_partitions = self.partitions(depth)
        with self._arranging:
            if num_partitions not in self._arranged:
                sorted_df = self.rows.repartition(
                    num_partitions, *self.key
                ).sortWithinPartitions(*self.key)
                self._arranged[num_partitions] = checkpoint(
                    replace(self, rows=sorted_df).vectors()
                )
            return self._arranged[num_partitions]

    def merged_vectors(self) -> DataFrame:
        """Return ``arranged_vectors`` coalesced into fewer partitions.

        A linear fit makes a hundred passes or more, and task startup takes longer than a pass over one partition.
        """
        num_tasks = max(
            math.ceil(self.partitions() / LINEAR_PARALLELISM_FACTOR), MIN_LINEAR_TASKS
        )
        return self.arranged_vectors().coalesce(num_tasks)


def _best_constant_margin(kind: str, severe_rate: float) -> float:
    if kind == "svm":
        return 1.0 if severe_rate > 0.5 else -1.0
    if severe_rate in (0, 1):
        return _SATURATED_MARGIN if severe_rate else -_SATURATED_MARGIN
    return math.log(severe_rate / (1 - severe_rate))


def _constant_model(kind: str, encoding: FeatureEncoding) -> LinearModel:
    weights = {slot.feature: 0.0 for slot in encoding.slots}
    return LinearModel(
        kind, encoding, weights, _best_constant_margin(kind, encoding.severe_rate)
    )


def _unscale_model(
    kind: str,
    fitted: LogisticRegressionModel | LinearSVCModel,
    encoding: FeatureEncoding,
) -> LinearModel:
    scaled_weights = zip(
        encoding.slots, fitted.coefficients.toArray().tolist(), strict=True
    )
    weights = {
        slot.feature: weight / slot.deviation if slot.deviation else 0.0
        for slot, weight in scaled_weights
    }
    return LinearModel(kind, encoding, weights, fitted.intercept)


def _logistic_estimator(
    max_iterations: int, tolerance: float = TOLERANCE
) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iterations, tol=tolerance, family="binomial")


def fit_logistic(
    training: TrainingSet,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> LinearModel:
    """Fit logistic regression with an intercept and no regularisation."""
    if not training.encoding.can_tell_labels_apart:
        return _constant_model("logistic", training.encoding)
    fitted = _logistic_estimator(max_iterations, tolerance).fit(
        training.merged_vectors()
    )
    return _unscale_model("logistic", fitted, training.encoding)


def _hinge_loss(model: LinearModel) -> Column:
    return F.avg(F.greatest(F.lit(0.0), 1 - model.margin() * (2 * F.col("label") - 1)))


def fit_svm(training: TrainingSet, max_iterations: int = MAX_ITERATIONS) -> LinearModel:
    """Fit a linear support vector machine with hinge loss, an intercept and no regularisation.

    MLlib's optimiser can hit the iteration limit far from the optimum, notably on linearly separable data.
    Logistic regression finds a separating hyperplane on such data, so its weights are also tried when the limit is
    hit, and the model with the lower hinge loss is returned.
    """
    if not training.encoding.can_tell_labels_apart:
        return _constant_model("svm", training.encoding)
    vectors = training.merged_vectors()
    fitted = LinearSVC(maxIter=max_iterations, tol=TOLERANCE).fit(vectors)
    model = _unscale_model("svm", fitted, training.encoding)
    if fitted.summary().totalIterations < max_iterations:
        return model
    fallback_model = _unscale_model(
        "svm", _logistic_estimator(max_iterations).fit(vectors), training.encoding
    )
    loss, fallback_loss = training.rows.select(
        _hinge_loss(model), _hinge_loss(fallback_model)
    ).first()
    log.warning(
        "The SVM did not converge in %d iterations. Its mean hinge loss is %.4f; that of the logistic weights %.4f.",
        max_iterations,
        loss,
        fallback_loss,
    )
    return fallback_model if fallback_loss < loss else model


def forest_estimator(trees: int, depth: int, seed: int) -> RandomForestClassifier:
    """Build a random forest estimator with bootstrap sampling, Gini impurity and sqrt feature subsets per split."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=FOREST_BINS,
        featureSubsetStrategy="sqrt",
        seed=seed,
        cacheNodeIds=depth > FOREST_DEPTH,
    )


def fit_trees(estimator: RandomForestClassifier, training: TrainingSet) -> Forest:
    """Fit the estimator. Split statistics are integer counts, so the result is independent of the reducer count."""
    if not training.encoding.can_tell_labels_apart:
        return Forest(training.encoding, None)
    spark = training.rows.sparkSession
    depth = estimator.getMaxDepth()
    vectors = training.arranged_vectors(depth)
    with (
        one_reducer_per_core(spark) if training.fills_cluster(depth) else nullcontext()
    ):
        return Forest(training.encoding, estimator.fit(vectors))


def fit_forest(
    training: TrainingSet,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit a random forest. The result depends on the rows and the seed, not on the cluster or input partitioning."""
    return fit_trees(forest_estimator(trees, depth, seed), training)


def fit_standard(
    kind: str, training: TrainingSet, seed: int = DEFAULT_SEED
) -> SeverityModel:
    """Fit one of ``STANDARD_MODELS`` with its default hyperparameters."""
    match kind:
        case "logistic":
            return fit_logistic(training)
        case "svm":
            return fit_svm(training)
        case "forest":
            return fit_forest(training, seed=seed)
    raise ValueError(
        f"unknown model {kind!r}; choose from {', '.join(STANDARD_MODELS)}"
    )


def fit_each(
    training: TrainingSet, fit: Callable[[str], Result], kinds: Sequence[str]
) -> dict[str, Result]:
    """Run ``fit`` concurrently for each model kind, deferring forests that saturate the cluster until the end.

    MLlib caches a copy of the rows per fit. A large forest's copy would evict those of the linear fits to disk.
    """
    spark = training.rows.sparkSession
    deferred = (
        [kind for kind in kinds if kind not in LINEAR_MODELS]
        if training.fills_cluster()
        else []
    )
    fitted = map_concurrently(
        spark, fit, [kind for kind in kinds if kind not in deferred]
    ) | map_concurrently(spark, fit, deferred)
    return {kind: fitted[kind] for kind in kinds}
