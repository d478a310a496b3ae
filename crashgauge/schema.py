"""Column names and types shared by all jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

REPORT_COLUMNS = {
    "provider": "string",
    "severity": "int",
    "start_time": "string",
    "end_time": "string",
    "distance_mi": "double",
    "description": "string",
    "city": "string",
    "state_code": "string",
    "temperature_f": "double",
    "wind_chill_f": "double",
    "humidity_pct": "double",
    "pressure_in": "double",
    "visibility_mi": "double",
    "wind_speed_mph": "double",
    "precipitation_in": "double",
    "weather_condition": "string",
}

# Maps numeric report columns to their model feature names, in feature order.
MEASURES = {
    "humidity_pct": "humidity",
    "distance_mi": "distance",
    "pressure_in": "pressure",
    "temperature_f": "temperature",
    "visibility_mi": "visibility",
    "wind_speed_mph": "wind_speed",
    "precipitation_in": "precipitation",
}

NUMERIC_FEATURES = (*MEASURES.values(), "duration_minutes")

MODEL_COLUMNS = {
    "label": "int",
    "distance": "double",
    "humidity": "double",
    "pressure": "double",
    "temperature": "double",
    "visibility": "double",
    "wind_speed": "double",
    "precipitation": "double",
    "weather_group": "string",
    "duration_minutes": "double",
}

VERSION_COLUMNS = {
    "accident_id": "bigint",
    "update_id": "bigint",
    "revised_at": "timestamp",
    "withdrawn": "boolean",
}

TABLE_SCHEMAS = {
    "accidents": {
        "accident_id": "bigint",
        **REPORT_COLUMNS,
        "received_at": "timestamp",
    },
    "accident_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "accident_updates": {
        **VERSION_COLUMNS,
        **REPORT_COLUMNS,
        "received_at": "timestamp",
    },
    "new_accidents": {
        "accident_id": "bigint",
        **{name: dtype for name, dtype in REPORT_COLUMNS.items() if name != "severity"},
        "received_at": "timestamp",
    },
    "score_log": {
        "run_id": "bigint",
        "accident_id": "bigint",
        "severity": "int",
        "score": "double",
        "scored_at": "timestamp",
    },
    "score_runs": {
        "run_id": "bigint",
        "model_name": "string",
        "run_stage": "string",
        "num_trees": "int",
        "max_depth": "int",
        "fold_no": "int",
        "score_kind": "string",
        "threshold": "double",
    },
    "weather_groups": {"weather_condition": "string", "weather_group": "string"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], input_name: str
) -> None:
    """Validate the schema up front, raising a single ``SchemaError`` that lists all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{input_name}: " + "; ".join(errors))
