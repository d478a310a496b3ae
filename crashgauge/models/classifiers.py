"""Fitted classifiers, each bundled with the feature encoding it was trained with.

``predict`` takes a DataFrame with the model columns and adds ``score`` and ``prediction``.
"""

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.metrics import logistic
from crashgauge.models.encoding import FeatureEncoding
from crashgauge.session import map_concurrently
from crashgauge.sources.folders import read_text, write_text
from crashgauge.sources.tables import scratch_table

# Maximum number of tree nodes held in memory at once, equivalent to ten full trees of depth 20.
NODE_LIMIT = 10 * 2**21


def _prediction(score_col: str, threshold: float) -> Column:
    return (F.col(score_col) > threshold).cast("int")


def _describe(
    spark: SparkSession, folder: str, encoding: FeatureEncoding, **metadata: object
) -> None:
    encoding.save(spark, folder)
    write_text(spark, f"{folder}/model.json", json.dumps(metadata, indent=1))


def _read_model_metadata(spark: SparkSession, folder: str) -> dict:
    return json.loads(read_text(spark, f"{folder}/model.json"))


@dataclass(frozen=True)
class LinearModel:
    """A 'logistic' or 'svm' model whose weights apply to the unscaled features.

    The score is a plain column expression, so scoring builds no vectors and compiles with the rest of its stage.
    """

    kind: str
    encoding: FeatureEncoding
    weights: Mapping[str, float]
    intercept: float

    @property
    def threshold(self) -> float:
        """The decision threshold. Rows scoring above it are predicted severe."""
        return 0.0 if self.kind == "svm" else 0.5

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of features. For 'logistic', this is the log odds of label 1."""
        terms = (
            slot.unscaled() * self.weights[slot.feature] for slot in self.encoding.slots
        )
        return sum(terms, start=F.lit(self.intercept))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``score`` and ``prediction``.

        The score is the margin for 'svm', and the probability of label 1 for 'logistic'.
        """
        margin = F.col("margin")
        return (
            df.withColumn("margin", self.margin())
            .withColumn("score", margin if self.kind == "svm" else logistic(margin))
            .withColumn("prediction", _prediction("score", self.threshold))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        _describe(
            spark,
            folder,
            self.encoding,
            kind=self.kind,
            weights=self.weights,
            intercept=self.intercept,
        )


@dataclass(frozen=True)
class Forest:
    """An MLlib random forest.

    If the training data lacked a class or had only constant features, ``trees`` is None and every row's score is
    the training severe rate.
    """

    encoding: FeatureEncoding
    trees: RandomForestClassificationModel | None

    kind = "forest"
    threshold = 0.5

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction``. The score is the severe fraction in the row's leaf, averaged over trees."""
        if self.trees is None:
            scored_df = df.withColumn("score", F.lit(self.encoding.severe_rate))
        else:
            predictions_df = self.trees.transform(
                df.select("*", self.encoding.vector())
            )
            scored_df = predictions_df.select(
                *df.columns, vector_to_array("probability")[1].alias("score")
            )
        return scored_df.withColumn("prediction", _prediction("score", self.threshold))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder, with the trees in MLlib's native format."""
        if self.trees is not None:
            self.trees.write().session(spark).save(f"{folder}/trees")
        num_nodes = 0 if self.trees is None else self.trees.totalNumNodes
        _describe(
            spark,
            folder,
            self.encoding,
            kind=self.kind,
            has_trees=self.trees is not None,
            nodes=num_nodes,
        )


@dataclass(frozen=True)
class LargeForest:
    """A random forest stored as sub-forests that are loaded on demand.

    ``groves`` maps the folder of each saved ``Forest`` to its tree count.
    """

    encoding: FeatureEncoding
    groves: Mapping[str, int]

    kind = "large_forest"
    threshold = 0.5

    def _passes(self, spark: SparkSession) -> list[list[str]]:
        passes, remaining_capacity = [], -1
        for folder in self.groves:
            num_nodes = _read_model_metadata(spark, folder)["nodes"]
            if num_nodes > remaining_capacity:
                passes = [*passes, []]
                remaining_capacity = NODE_LIMIT
            passes[-1].append(folder)
            remaining_capacity -= num_nodes
        return passes

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction``. The score is the mean of the sub-forest scores, weighted by tree count.

        Models with more than ``NODE_LIMIT`` nodes are scored in several passes.
        """
        spark = df.sparkSession
        votes_df = df.withColumn("_votes", F.lit(0.0))
        for pass_index, folders in enumerate(self._passes(spark)):
            if pass_index:
                votes_df = scratch_table(votes_df)
            for folder, subforest in map_concurrently(
                spark, partial(load_model, spark), folders
            ).items():
                votes = F.col("_votes") + F.col("score") * self.groves[folder]
                votes_df = subforest.predict(votes_df).select(
                    *df.columns, votes.alias("_votes")
                )
        scored_df = votes_df.select(
            *df.columns, (F.col("_votes") / sum(self.groves.values())).alias("score")
        )
        return scored_df.withColumn("prediction", _prediction("score", self.threshold))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model metadata to a new folder. Sub-forests are referenced by relative path, not copied."""
        tree_counts = {
            posixpath.relpath(path, folder): num_trees
            for path, num_trees in self.groves.items()
        }
        _describe(spark, folder, self.encoding, kind=self.kind, groves=tree_counts)


SeverityModel = LinearModel | Forest | LargeForest


def load_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Load a saved model of any kind from a folder."""
    encoding = FeatureEncoding.load(spark, folder)
    match _read_model_metadata(spark, folder):
        case {"kind": kind, "weights": weights, "intercept": intercept}:
            return LinearModel(kind, encoding, weights, intercept)
        case {"kind": Forest.kind, "has_trees": has_trees}:
            reader = RandomForestClassificationModel.read().session(spark)
            return Forest(
                encoding, reader.load(f"{folder}/trees") if has_trees else None
            )
        case {"kind": LargeForest.kind, "groves": tree_counts}:
            return LargeForest(
                encoding,
                {
                    f"{folder}/{path}": num_trees
                    for path, num_trees in tree_counts.items()
                },
            )
    raise ValueError(f"{folder} holds no model of a known kind")


def predict_each(
    models: Mapping[str, SeverityModel], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score rows with several models in one scan. Returns ``keep_cols``, ``model``, ``score`` and ``prediction``."""
    stack_args = []
    for index, (name, model) in enumerate(models.items()):
        score_col = f"_score_{index}"
        df = model.predict(df).select(*df.columns, F.col("score").alias(score_col))
        stack_args += [F.lit(name), score_col, _prediction(score_col, model.threshold)]
    return df.select(
        *keep_cols,
        F.stack(F.lit(len(models)), *stack_args).alias("model", "score", "prediction"),
    )
