"""Model promotion: replace the serving model only when a candidate has a higher ROC AUC on the same test set.

Each run writes a new version containing a complete ``serving`` model. Scoring loads the latest committed version, so
an interrupted run always leaves a serving model available. Earlier versions are retained.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.jobs.scoring import load_models
from crashgauge.models.classifiers import SeverityModel
from crashgauge.models.scorecard import scorecard
from crashgauge.models.training import (
    STANDARD_MODELS,
    TrainingSet,
    fit_each,
    fit_logistic,
    fit_standard,
)
from crashgauge.operators.splits import split_train_test, with_split
from crashgauge.reporting import log, report
from crashgauge.session import create_small_dataframe
from crashgauge.sources.folders import new_version
from crashgauge.sources.tables import save_table, scratch_table

SERVING = "serving"

_CANDIDATES_SCHEMA = (
    "candidate string, input_rows bigint, train_rows bigint, test_rows bigint, auc double, "
    "changed_count bigint, chosen boolean"
)


def deploy_initial_model(
    model_input: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> None:
    """Fit logistic regression on the training split of the model input and deploy it as the serving model."""
    train_df, _ = split_train_test(with_split(model_input, seed=seed))
    model = fit_logistic(TrainingSet.of(scratch_table(train_df)))
    with new_version(model_input.sparkSession, output_dir) as version_dir:
        model.save(model_input.sparkSession, f"{version_dir}/{SERVING}")


def _count_changed_predictions(
    models: dict[str, SeverityModel], test_df: DataFrame
) -> dict[str, int]:
    for name, model in models.items():
        test_df = model.predict(test_df).select(
            *test_df.columns, F.col("prediction").alias(name)
        )
    return (
        test_df.select(
            *(F.count_if(F.col(name) != F.col(SERVING)).alias(name) for name in models)
        )
        .first()
        .asDict()
    )


def retrain(
    model_input: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the standard models on the training split and promote the candidate with the highest test ROC AUC.

    The current serving model is loaded from ``output_dir`` and wins ties. It must have been trained with the same seed
    to avoid test set leakage. Writes and returns the ``candidates`` table.
    """
    spark = model_input.sparkSession
    models = load_models(spark, output_dir, [SERVING])
    train_df, test_df = split_train_test(
        with_split(scratch_table(model_input), seed=seed)
    )
    training_set = TrainingSet.of(train_df)
    models |= fit_each(
        training_set,
        lambda name: fit_standard(name, training_set, seed),
        STANDARD_MODELS,
    )

    scorecard_df = scorecard(models, test_df)
    changed_counts = _count_changed_predictions(models, test_df)
    metrics_by_model = {
        row["model"]: row
        for row in scorecard_df.select(
            "model", "train_rows", "test_rows", "auc"
        ).collect()
    }
    best_name = max(models, key=lambda name: metrics_by_model[name]["auc"] or 0.0)
    candidates = [
        (
            name,
            training_set.size + test_rows,
            train_rows,
            test_rows,
            auc,
            changed_counts[name],
            name == best_name,
        )
        for name, train_rows, test_rows, auc in metrics_by_model.values()
    ]
    with new_version(spark, output_dir) as version_dir:
        models[best_name].save(spark, f"{version_dir}/{SERVING}")
        report("Test confusion matrices and metrics", scorecard_df, version_dir)
        log.info("The candidate '%s' ranks the test accidents best.", best_name)
        return save_table(
            create_small_dataframe(spark, candidates, _CANDIDATES_SCHEMA).coalesce(1),
            f"{version_dir}/candidates",
        )
