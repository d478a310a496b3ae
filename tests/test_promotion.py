"""Test model retraining and promotion to serving."""

import pytest
from pyspark.sql import functions as F

from crashgauge.jobs.promotion import SERVING, retrain, deploy_initial_model
from crashgauge.jobs.scoring import load_models
from crashgauge.operators.splits import with_split
from crashgauge.plans.inputs import usable_history
from crashgauge.plans.modelling import retrain_and_promote
from crashgauge.plans.revisions import refresh_model_input
from tests import by_hand
from tests.comparing import assert_rows
from tests.stopping import stopped_before_finishing


def test_better_challenger_is_promoted_unless_run_is_interrupted(
    spark, few_rows, tmp_path, job_log
):
    def load_serving_model():
        return load_models(spark, str(tmp_path), [SERVING])[SERVING]

    deploy_initial_model(
        few_rows.withColumn("label", 1 - F.col("label")), str(tmp_path)
    )
    initial_model = load_serving_model()
    with stopped_before_finishing("v000002"):
        retrain(few_rows, str(tmp_path))
    assert load_serving_model() == initial_model

    leaderboard = retrain(few_rows, str(tmp_path)).toPandas().set_index("candidate")
    [winner] = leaderboard.index[leaderboard["chosen"]]
    test_df = with_split(few_rows).where("side = 'test'")
    old_predictions, new_predictions = (
        model.predict(test_df).toPandas()
        for model in (initial_model, load_serving_model())
    )
    assert load_serving_model().kind == winner == leaderboard["auc"].idxmax()
    assert leaderboard["auc"][SERVING] == pytest.approx(
        by_hand.roc_area(old_predictions["score"], old_predictions["label"])
    )
    assert leaderboard["auc"][winner] == pytest.approx(
        by_hand.roc_area(new_predictions["score"], new_predictions["label"])
    )
    assert list(leaderboard["changed_count"][[SERVING, winner]]) == [
        0,
        (old_predictions["prediction"] != new_predictions["prediction"]).sum(),
    ]
    assert (
        list(tmp_path.glob("v000001-*/serving/model.json"))
        and "Test confusion matrices" in job_log.text
    )


def test_serving_model_is_retained_when_every_auc_is_null(few_rows, tmp_path):
    deploy_initial_model(few_rows, str(tmp_path))
    leaderboard = retrain(few_rows.where("label = 0"), str(tmp_path))
    assert_rows(
        leaderboard.where("chosen OR auc IS NOT NULL").select("candidate", "auc"),
        [(SERVING, None)],
    )


def test_challengers_train_on_revised_history_and_serving_model_on_original(
    spark, medium_dir
):
    leaderboard = (
        retrain_and_promote(spark, medium_dir).toPandas().set_index("candidate")
    )
    original_df = with_split(usable_history(spark, medium_dir))
    change_counts = dict(
        refresh_model_input(spark, medium_dir).groupBy("change_kind").count().collect()
    )
    assert set(leaderboard["input_rows"]) == {
        original_df.count() + change_counts["added"] - change_counts["removed"]
    }
    assert (
        leaderboard["train_rows"][SERVING]
        == original_df.where("side = 'train'").count()
    )
    assert leaderboard.drop(SERVING).eval("train_rows + test_rows == input_rows").all()
    assert (
        leaderboard["chosen"].sum() == 1
        and leaderboard["auc"].min() > leaderboard["auc"]["logistic"] - 0.04
    )
