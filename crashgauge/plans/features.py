"""Queries for feature encoding and scaling."""

from pyspark.sql import DataFrame, SparkSession

from crashgauge.jobs.scoring import encode_reports, publish_encoding
from crashgauge.models.encoding import WEATHER, fit_encoding
from crashgauge.operators.vocabulary import index_conditions
from crashgauge.plans.inputs import load_new_reports_and_weather_groups, usable_history
from crashgauge.plans.shared_sql import USABLE_HISTORY_SQL, model_input_sql
from crashgauge.schema import MEASURES
from crashgauge.session import create_small_dataframe
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table

_ONE_HOT_SQL = "[(weather_group = name)::DOUBLE FOR name IN names]"
_VECTOR_SQL = (
    f"[{', '.join(MEASURES.values())}] || {_ONE_HOT_SQL} || [duration_minutes]"
)
_SCALED_SQL = "list_transform(features, lambda value, slot: if(spreads[slot] = 0, 0, value / spreads[slot]))"

_FITTED_SQL = f"""
WITH usable AS {USABLE_HISTORY_SQL},
indexed AS (
    SELECT weather_group, count(*) AS row_count,
           (row_number() OVER (ORDER BY count(*) DESC, weather_group) - 1)::INT AS weather_index
    FROM usable GROUP BY weather_group
),
vocabulary AS (SELECT coalesce(list(weather_group ORDER BY weather_index), []) FROM indexed),
vectors AS (SELECT *, {_VECTOR_SQL} AS features FROM (SELECT *, (FROM vocabulary) AS names FROM usable)),
scales AS (
    SELECT slot_no, feature, avg(value) AS mean_value, if(min(value) < max(value), stddev_samp(value), 0) AS std_value
    FROM (SELECT (generate_subscripts(features, 1) - 1)::INT AS slot_no, unnest(features) AS value,
                 unnest({list(MEASURES.values())} || ['weather=' || name FOR name IN names] || ['duration_minutes'])
                     AS feature
          FROM vectors)
    GROUP BY slot_no, feature
),
deviations AS (SELECT coalesce(list(std_value ORDER BY slot_no), repeat([0], 8)) FROM scales)
"""


def weather_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index weather groups by descending frequency."""
    encoding = fit_encoding(usable_history(spark, data_dir))
    group_counts = zip(encoding.groups, encoding.group_sizes, strict=True)
    rows = [(group, count, index) for index, (group, count) in enumerate(group_counts)]
    return create_small_dataframe(
        spark, rows, "weather_group string, row_count bigint, weather_index int"
    )


WEATHER_INDEX_SQL = f"{_FITTED_SQL} SELECT * FROM indexed"


def weather_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the weather group of each usable accident."""
    history_df = usable_history(spark, data_dir)
    weather_encoding = fit_encoding(history_df).only([WEATHER])
    one_hot_col = weather_encoding.array(scaled=False).alias("weather_slots")
    return history_df.select(
        "accident_id",
        weather_encoding.weather_index().alias("weather_index"),
        one_hot_col,
    )


WEATHER_ONE_HOT_SQL = f"""{_FITTED_SQL}
SELECT accident_id, weather_index, {_ONE_HOT_SQL} AS weather_slots FROM vectors JOIN indexed USING (weather_group)
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each usable accident's measures, one-hot weather group and duration into an unscaled vector."""
    history_df = usable_history(spark, data_dir)
    return history_df.select(
        "accident_id",
        "label",
        fit_encoding(history_df).array(scaled=False).alias("features"),
    )


FEATURE_VECTORS_SQL = f"{_FITTED_SQL} SELECT accident_id, label, features FROM vectors"


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean and the standard deviation used to scale it."""
    encoding = fit_encoding(usable_history(spark, data_dir))
    slots = encoding.slots if encoding.row_count else ()
    rows = [
        (index, slot.feature, slot.mean, slot.deviation)
        for index, slot in enumerate(slots)
    ]
    return create_small_dataframe(
        spark, rows, "slot_no int, feature string, mean_value double, std_value double"
    )


FEATURE_SCALES_SQL = f"{_FITTED_SQL} SELECT * FROM scales"


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled feature vectors used to train the classifiers."""
    history_df = usable_history(spark, data_dir)
    return history_df.select(
        "accident_id", "label", fit_encoding(history_df).array().alias("scaled")
    )


SCALED_FEATURES_SQL = f"""{_FITTED_SQL}
SELECT accident_id, label, {_SCALED_SQL} AS scaled FROM (SELECT *, (FROM deviations) AS spreads FROM vectors)
"""


def new_accident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoding on historical data, then use it to transform new reports into scaled vectors."""
    encoding_dir = create_scratch_folder(spark, "encoding")
    publish_encoding(usable_history(spark, data_dir), encoding_dir)
    return encode_reports(
        *load_new_reports_and_weather_groups(spark, data_dir), encoding_dir
    )


NEW_ACCIDENT_FEATURES_SQL = f"""{_FITTED_SQL},
reports AS (
    SELECT *, (FROM vocabulary) AS names, (FROM deviations) AS spreads
    FROM {model_input_sql("(SELECT DISTINCT *, 0 AS severity FROM new_accidents)", "accident_id")}
)
SELECT accident_id, weather_group, {_SCALED_SQL} AS scaled FROM (SELECT *, {_VECTOR_SQL} AS features FROM reports)
"""


def new_condition_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each new report's weather condition by historical frequency; unseen values share one extra index."""
    return index_conditions(
        load_table(spark, data_dir, "accidents"),
        load_table(spark, data_dir, "new_accidents"),
    )


NEW_CONDITION_INDEX_SQL = """
WITH known AS (
    SELECT weather_condition, row_number() OVER (ORDER BY count(*) DESC, weather_condition) - 1 AS number
    FROM accidents WHERE weather_condition IS NOT NULL GROUP BY weather_condition
)
SELECT DISTINCT accident_id, weather_condition,
       coalesce(number, (SELECT count(*) FROM known))::INT AS condition_index, number IS NOT NULL AS seen
FROM new_accidents LEFT JOIN known USING (weather_condition)
"""
