"""Test data factories. All reports, locations and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from crashgauge.schema import MEASURES, REPORT_COLUMNS, TABLE_SCHEMAS, to_ddl
from crashgauge.session import create_small_dataframe

ARRIVAL_TIME = datetime(2021, 6, 1, 12, tzinfo=UTC)

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1e-7, 123456.789]
EDGE_CASE_TIMES = [
    None,
    "",
    "pending",
    "2021-06-01",
    "2021-06-01 08:00",
    "2021-06-01T08:00:00",
    " 2021-06-01 08:00:00",
    "2021/06/01 08:00:00",
    "2021-6-1 8:0:0      ",
    "2021-02-29 08:00:00",
    "2020-02-29 08:00:00",
    "2021-06-01 24:00:00",
    "2021-06-01 23:59:60",
    "0000-06-01 08:00:00",
    "２０２１-06-01 08:00:00",
    "2021-06-01 08:00:59.999999999",
    "2021-06-01 08:00:00+05:00",
    "2021-03-14 02:30:00",
    "2021-11-07 01:30:00",
    "1969-12-31 23:59:59",
]
EDGE_CASE_WEATHER = [
    None,
    "",
    "N/A",
    "N/A Precipitation",
    "clear",
    "Fair ",
    "T Storm",
    "Tornado",
    "\u00e9",
    "e\u0301",
    "😀",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "N/A",
    " padded ",
    'said "stop", then',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "#1",
    "é" * 30_000,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_accident(accident_id, **overrides):
    """Build a complete record of a mild, 30-minute accident in fair weather, with optional field overrides."""
    return {
        "accident_id": accident_id,
        "provider": "feed",
        "severity": 2,
        "start_time": "2021-06-01 08:00:00",
        "end_time": "2021-06-01 08:30:00",
        "distance_mi": 0.5,
        "description": "Lane blocked",
        "city": "Testville",
        "state_code": "TV",
        "temperature_f": 60.0,
        "wind_chill_f": 58.0,
        "humidity_pct": 50.0,
        "pressure_in": 29.9,
        "visibility_mi": 10.0,
        "wind_speed_mph": 5.0,
        "precipitation_in": 0.0,
        "weather_condition": "Fair",
        "received_at": ARRIVAL_TIME + timedelta(minutes=accident_id),
    } | overrides


def make_varied_accidents(count, first_id=0):
    """Generate complete accident records in which longer distances and snow make high severity more likely."""
    rng, rows = random.Random(first_id), []
    for accident_id in range(first_id, first_id + count):
        weather = rng.choice(
            ["Fair", "Fair", "Fair", "Cloudy", "Cloudy", "Rain", "Snow"]
        )
        start = datetime(
            rng.randint(2019, 2021), rng.randint(1, 12), rng.randint(1, 28)
        )
        measures = {name: round(rng.expovariate(1), 2) for name in MEASURES}
        is_severe = measures["distance_mi"] + (weather == "Snow") + rng.gauss() > 2
        rows.append(
            make_accident(
                accident_id,
                severity=rng.choice([3, 4] if is_severe else [1, 2]),
                provider=rng.choice(["feed", "feed", "app"]),
                city=rng.choice(["Testville", "Mockton"]),
                state_code=rng.choice(["TV", "MK"]),
                start_time=str(start),
                end_time=str(start + timedelta(seconds=rng.randint(1, 9_000))),
                weather_condition=weather,
                **measures,
            )
        )
    return rows


def update(update_id, accident_id, hour, **overrides):
    """Build an accident update with ``revised_at`` set to ``hour`` hours after ``ARRIVAL_TIME``."""
    version_fields = {
        "update_id": update_id,
        "revised_at": ARRIVAL_TIME + timedelta(hours=hour),
        "received_at": ARRIVAL_TIME + timedelta(days=update_id % 5),
        "withdrawn": False,
    }
    return make_accident(accident_id, **version_fields | overrides)


def make_withdrawal(update_id, accident_id, hour):
    return update(
        update_id, accident_id, hour, withdrawn=True, **dict.fromkeys(REPORT_COLUMNS)
    )


def make_dataframe(spark, name, rows):
    """Create a DataFrame from ``rows`` using the schema of input table ``name``."""
    return create_small_dataframe(
        spark,
        [[row[column] for column in TABLE_SCHEMAS[name]] for row in rows],
        to_ddl(TABLE_SCHEMAS[name]),
    )


def write_parquet(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(folder, tables):
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _make_edge_case_reports(first_id):
    edge_cases = [
        *(
            {name: value}
            for name in ("distance_mi", "humidity_pct", "wind_chill_f")
            for value in EDGE_CASE_NUMBERS
        ),
        *(
            {name: value}
            for name in ("start_time", "end_time")
            for value in EDGE_CASE_TIMES
        ),
        *(
            {"weather_condition": value, "severity": level}
            for value in EDGE_CASE_WEATHER
            for level in (1, 4)
        ),
        *({"description": value} for value in EDGE_CASE_TEXTS),
        *({"severity": value} for value in (0, 5, -1)),
        *({name: None} for name in REPORT_COLUMNS),
        dict.fromkeys(REPORT_COLUMNS),
        {"state_code": "one group", "severity": 1},
        {"state_code": "one group", "severity": 4},
        {"state_code": "one class", "weather_condition": "Rain"},
        {"state_code": "one class"},
        {"received_at": datetime(2021, 6, 2, 8, tzinfo=UTC)},
        {"received_at": datetime(2021, 6, 2, 8, microsecond=1, tzinfo=UTC)},
    ]
    return [
        make_accident(first_id + index, **overrides)
        for index, overrides in enumerate(edge_cases)
    ]


def _make_edge_case_updates():
    versions = [
        update(1, 0, hour=2, severity=4),
        update(2, 0, hour=1, severity=1),
        update(4, 1, hour=1, city="Later id"),
        update(3, 1, hour=1, city="Earlier id"),
        make_withdrawal(5, 2, hour=5),
        update(9, 2, hour=4),
        make_withdrawal(8, 3, hour=1),
        update(10, 3, hour=2, severity=3),
        update(11, 4, hour=1, humidity_pct=None),
        update(12, 5, hour=1, state_code=None, severity=None),
        update(13, 9_001, hour=1),
        make_withdrawal(14, 9_002, hour=1),
        update(15, 1_000, hour=1),
        update(16, 1_001, hour=1, distance_mi=math.nan),
        update(17, 1_004, hour=1, distance_mi=0.0, description="Same for the models"),
    ]
    return versions + versions[:4]


def _make_edge_case_runs():
    runs = [
        (1, "logistic", "holdout", None, None, None, "probability", 0.5),
        (2, "svm", "holdout", None, None, None, "margin", 0.0),
        (3, "constant", "holdout", None, None, None, "probability", 0.5),
        (4, "silent", "holdout", None, None, None, "probability", 0.5),
        (5, "forest", "fold", 50, 5, 0, "probability", 0.5),
        (6, "forest", "fold", 50, 5, 1, "probability", 0.5),
        (7, "forest", "fold", 200, 10, 0, "probability", 0.5),
        (8, "forest", "Fold", 100, 5, 0, "Probability", 0.5),
    ]
    return [dict(zip(TABLE_SCHEMAS["score_runs"], run, strict=True)) for run in runs]


def _make_edge_case_scores():
    rng = random.Random(7)
    values = [None, math.nan, math.inf, -0.0, 0.0, 0.1, 0.3, 0.5, 0.7, 1.0, -2.5, 1.5]
    scores = [
        {
            "run_id": run_id,
            "accident_id": rng.choice([None, 77_777, *range(25)]),
            "severity": 1 if run_id == 6 else rng.choice([None, 0, 1, 2, 2, 2, 3, 5]),
            "score": 0.25 if run_id == 3 else rng.choice(values),
            "scored_at": ARRIVAL_TIME
            + timedelta(hours=rng.choice([0, 11, 12, 14, 40])),
        }
        for run_id in (1, 2, 3, 5, 6, 7, 8, 99)
        for _ in range(80)
    ]
    return scores + scores[::9]
