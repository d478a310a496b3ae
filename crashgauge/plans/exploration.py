"""Queries for exploratory analysis of weather, features and severity in historical accident data."""

from pyspark.sql import DataFrame, SparkSession

from crashgauge.models.training import FOREST_BINS
from crashgauge.operators import feature_stats, weather_effects
from crashgauge.plans.inputs import load_history_and_weather_groups, usable_history
from crashgauge.plans.shared_sql import (
    ENRICHED_HISTORY_SQL,
    USABLE_HISTORY_SQL,
    model_input_sql,
)
from crashgauge.schema import MEASURES, NUMERIC_FEATURES
from crashgauge.sources.tables import load_table

_LABELLED_HISTORY_SQL = f"(FROM {ENRICHED_HISTORY_SQL} WHERE severity IS NOT NULL)"
_FEATURE_VALUES_SQL = f"""(
    SELECT label, unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{", ".join(NUMERIC_FEATURES)}]) AS value
    FROM {USABLE_HISTORY_SQL})"""


def severity_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severe rate for each weather group."""
    return weather_effects.compute_severe_rates(
        *load_history_and_weather_groups(spark, data_dir)
    )


SEVERITY_BY_WEATHER_SQL = f"""
WITH graded AS {_LABELLED_HISTORY_SQL}
SELECT weather_group, count(*) AS row_count, sum(label)::BIGINT AS severe_count, avg(label) AS severe_rate,
       avg(label) / nullif((SELECT avg(label) FROM graded), 0) AS lift
FROM graded GROUP BY weather_group
"""


def duration_quantiles_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration quantiles by weather group and severity label."""
    return weather_effects.compute_duration_quantiles(
        *load_history_and_weather_groups(spark, data_dir)
    )


DURATION_QUANTILES_BY_WEATHER_SQL = f"""
SELECT weather_group, label, len(sorted) AS row_count, list_avg(sorted) AS mean_minutes,
       sorted[ceil(50 * row_count / 100)::INT] AS p50, sorted[ceil(90 * row_count / 100)::INT] AS p90,
       sorted[ceil(99 * row_count / 100)::INT] AS p99
FROM (SELECT weather_group, label, list(duration_minutes ORDER BY duration_minutes) AS sorted
      FROM {_LABELLED_HISTORY_SQL} WHERE duration_minutes IS NOT NULL GROUP BY ALL)
"""


def weather_label_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic for independence of weather group and severity label in each state."""
    return weather_effects.compute_chi_square_by_state(
        *load_history_and_weather_groups(spark, data_dir)
    )


WEATHER_LABEL_CHI_SQUARE_SQL = f"""
WITH cells AS (SELECT state_code, weather_group, label, count(*) AS observed FROM {_LABELLED_HISTORY_SQL} GROUP BY ALL),
grid AS (
    SELECT *, group_total * class_total / total AS expected
    FROM (SELECT state_code, sum(observed) AS total FROM cells GROUP BY ALL)
    JOIN (SELECT state_code, weather_group, sum(observed) AS group_total FROM cells GROUP BY ALL) USING (state_code)
    JOIN (SELECT state_code, label, sum(observed) AS class_total FROM cells GROUP BY ALL) USING (state_code)
)
SELECT state_code, sum(observed)::BIGINT AS row_count,
       ((count(DISTINCT weather_group) - 1) * (count(DISTINCT label) - 1))::INT AS freedom,
       if(freedom > 0, sum(pow(coalesce(observed, 0) - expected, 2) / expected), NULL) AS chi_square,
       sqrt(chi_square / row_count) AS cramers_v
FROM grid LEFT JOIN cells USING (state_code, weather_group, label) GROUP BY state_code
"""


def monthly_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and trailing 12-month severe rates for each weather group."""
    return weather_effects.compute_monthly_trend(
        *load_history_and_weather_groups(spark, data_dir)
    )


MONTHLY_SEVERITY_TREND_SQL = f"""
SELECT weather_group, month_start, count(*) AS row_count, avg(label) AS severe_rate,
       sum(sum(label)) OVER past / sum(count(*)) OVER past AS trailing_rate
FROM (SELECT *, date_trunc('month', started_at)::DATE AS month_start FROM {_LABELLED_HISTORY_SQL} WHERE started_at IS NOT NULL)
GROUP BY weather_group, month_start
WINDOW past AS (PARTITION BY weather_group ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
"""


def city_weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's weather-adjusted severe accident risk and median accident duration."""
    return weather_effects.compute_city_risk(
        *load_history_and_weather_groups(spark, data_dir)
    )


CITY_WEATHER_RISK_SQL = f"""
SELECT state_code, city, count(*) AS row_count, sum(label)::BIGINT AS severe_count, sum(rate) AS expected_count,
       severe_count / nullif(expected_count, 0) AS risk_ratio, median(duration_minutes) AS median_minutes
FROM (SELECT *, avg(label) OVER (PARTITION BY weather_group) AS rate FROM {model_input_sql("accidents", "state_code, city")})
WHERE state_code IS NOT NULL AND city IS NOT NULL GROUP BY state_code, city
"""


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature by label."""
    return feature_stats.summarize_by_label(usable_history(spark, data_dir))


FEATURE_SUMMARY_BY_LABEL_SQL = f"""
SELECT label, feature, count(*) AS row_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM {_FEATURE_VALUES_SQL} GROUP BY label, feature
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    return feature_stats.compute_correlations(usable_history(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""
WITH variables AS (SELECT unnest({[*NUMERIC_FEATURES, "label"]}) AS name, unnest(range(1, 10)) AS slot),
vectors AS (SELECT [{", ".join(NUMERIC_FEATURES)}, label] AS x FROM {USABLE_HISTORY_SQL})
SELECT a.name AS variable_a, b.name AS variable_b, nullif(corr(x[a.slot], x[b.slot]), 'NaN') AS correlation
FROM variables a JOIN variables b ON a.slot < b.slot LEFT JOIN vectors ON true GROUP BY ALL
"""


def severe_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severe rate by exact decile for each numeric feature."""
    return feature_stats.compute_severe_rate_bands(usable_history(spark, data_dir))


SEVERE_RATE_BY_BAND_SQL = f"""
SELECT feature, (10 * smaller // total)::INT AS band_no, min(value) AS low_value, max(value) AS high_value,
       count(*) AS row_count, avg(label) AS severe_rate
FROM (SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS smaller,
             count(*) OVER (PARTITION BY feature) AS total
      FROM {_FEATURE_VALUES_SQL})
GROUP BY feature, band_no
"""


def approx_feature_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile bin edges for each numeric feature, using the same bin count as the random forests."""
    return feature_stats.estimate_bin_edges(
        usable_history(spark, data_dir), FOREST_BINS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between historical and new reports."""
    return feature_stats.compute_drift(
        load_table(spark, data_dir, "accidents"),
        load_table(spark, data_dir, "new_accidents"),
    )


FEATURE_DRIFT_SQL = f"""
WITH readings AS (
    SELECT is_new, unnest({list(MEASURES)}) AS measure, unnest([{", ".join(MEASURES)}]) AS value
    FROM (SELECT *, 0 AS is_new FROM accidents UNION ALL BY NAME SELECT DISTINCT *, 1 AS is_new FROM new_accidents)
), gaps AS (
    SELECT *, abs(sum(is_new) OVER below / nullif(sum(is_new) OVER whole, 0)
                  - sum(1 - is_new) OVER below / nullif(sum(1 - is_new) OVER whole, 0)) AS gap
    FROM readings WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY measure), below AS (PARTITION BY measure ORDER BY value)
)
SELECT measure, count(*) FILTER (is_new = 0) AS old_count, count(*) FILTER (is_new = 1) AS new_count,
       avg(value) FILTER (is_new = 0) AS old_mean, avg(value) FILTER (is_new = 1) AS new_mean, max(gap) AS ks_distance
FROM unnest({list(MEASURES)}) AS names(measure) LEFT JOIN gaps USING (measure) GROUP BY measure
"""
