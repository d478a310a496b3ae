"""DuckDB SQL fragments shared by several named queries."""

from crashgauge.schema import MEASURES, REPORT_COLUMNS


def valid_time_sql(column: str) -> str:
    """Build a SQL expression that parses a string column as a timestamp, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}') "
        f"AND {column} NOT LIKE '0000%' THEN try_strptime({column}[:19], '%Y-%m-%d %H:%M:%S') END"
    )


def missing_sql(column: str) -> str:
    """Build a SQL predicate that checks whether a report column is null or NaN."""
    return (
        f"coalesce(isnan({column}), true)"
        if REPORT_COLUMNS[column] == "double"
        else f"({column} IS NULL)"
    )


def enriched_reports_sql(reports: str) -> str:
    """Build a subquery that adds the label, weather group, parsed timestamps and duration to reports."""
    return f"""(
    SELECT r.*, {LABEL_SQL} AS label, coalesce(g.weather_group, 'Unknown') AS weather_group,
           {valid_time_sql("start_time")} AS started_at, {valid_time_sql("end_time")} AS ended_at,
           date_diff('second', started_at, ended_at) / 60 AS duration_minutes
    FROM {reports} r LEFT JOIN weather_groups g ON g.weather_condition = r.weather_condition)"""


def model_input_sql(reports: str, passthrough_columns: str) -> str:
    """Build a subquery that selects the passthrough columns, label and features from valid reports."""
    return f"""(
    SELECT {passthrough_columns}, label, distance_mi AS distance, humidity_pct AS humidity, pressure_in AS pressure,
           temperature_f AS temperature, visibility_mi AS visibility, wind_speed_mph AS wind_speed,
           precipitation_in AS precipitation, weather_group, duration_minutes
    FROM {enriched_reports_sql(reports)}
    WHERE severity IS NOT NULL AND duration_minutes IS NOT NULL
      AND {" AND ".join(f"isfinite({measure})" for measure in MEASURES)})"""


def _round_half_up_sql(numerator: str, denominator: str) -> str:
    return f"coalesce((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) / 10000, 0)"


LABEL_SQL = "CASE WHEN severity IN (1, 2) THEN 0 ELSE 1 END"
IS_COMPLETE_SQL = "NOT (" + " OR ".join(map(missing_sql, REPORT_COLUMNS)) + ")"
ENRICHED_HISTORY_SQL = enriched_reports_sql("accidents")
USABLE_HISTORY_SQL = model_input_sql("accidents", "accident_id")

LABELLED_SCORES_SQL = f"(SELECT *, {LABEL_SQL} AS label FROM score_log WHERE severity IS NOT NULL AND isfinite(score))"
LOGGED_PREDICTIONS_SQL = f"(SELECT *, (score > threshold)::INT AS prediction FROM {LABELLED_SCORES_SQL} JOIN score_runs USING (run_id))"

OUTCOMES_AND_METRICS_SQL = f"""
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    {_round_half_up_sql("tp + tn", "tp + tn + fp + fn")} AS accuracy, {_round_half_up_sql("tp", "tp + fp")} AS "precision",
    {_round_half_up_sql("tp", "tp + fn")} AS recall, {_round_half_up_sql("2 * tp", "2 * tp + fp + fn")} AS f1"""
