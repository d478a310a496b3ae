"""Queries that load, audit and export accident CSV files."""

from pyspark.sql import DataFrame, SparkSession

from crashgauge.functions.csv_text import MISSING_TOKENS
from crashgauge.jobs.ingest import export_history, load_csv, quarantine_lines
from crashgauge.operators.records import audit_files, infer_field_types
from crashgauge.plans.inputs import load_archived_lines, restore_archived_csv
from crashgauge.plans.shared_sql import valid_time_sql
from crashgauge.schema import REPORT_COLUMNS
from crashgauge.sources.csv_files import STANDARD_LAYOUT
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import load_table

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CAST_TEMPLATES = {
    "string": "{0}",
    "int": f"if(regexp_full_match({{0}}, '{_INTEGER_PATTERN}'), try_cast({{0}} AS INT), NULL)",
    "double": f"if(regexp_full_match({{0}}, '{_DECIMAL_PATTERN}'), try_cast({{0}} AS DOUBLE), NULL)",
}
_NUMBERED_FIELDS = list(enumerate(STANDARD_LAYOUT.fields, start=1))

_SPLIT_LINES_SQL = f"""(
    SELECT *, line_text = '{STANDARD_LAYOUT.header_line}' AS is_header,
           CASE WHEN NOT is_header AND regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN},){{17}}') THEN [
               if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)
               FOR text IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
           ] END AS texts
    FROM accident_lines)"""

PARSED_LINES_SQL = f"""(
    SELECT *, {", ".join(f"{_CAST_TEMPLATES[field.kind].format(f'given[{pos}]')} AS {field.column}" for pos, field in _NUMBERED_FIELDS)},
           CASE {" ".join(f"WHEN given[{pos}] NOTNULL AND {f.column} ISNULL THEN '{f.header}'" for pos, f in _NUMBERED_FIELDS)}
           END AS bad_field,
           CASE WHEN is_header OR line_text = '' THEN 'skipped' WHEN texts IS NULL THEN 'bad_layout'
                WHEN bad_field IS NOT NULL THEN 'bad_number' ELSE 'accepted' END AS status
    FROM (SELECT *, [if(text IN {("", *MISSING_TOKENS)}, NULL, text) FOR text IN texts] AS given
          FROM {_SPLIT_LINES_SQL}))"""


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw accident CSV into a typed table, converting common missing-value tokens to null."""
    work_dir = create_scratch_folder(spark, "load")
    return load_csv(
        spark, restore_archived_csv(spark, data_dir, work_dir), f"{work_dir}/output"
    ).records


CSV_TYPED_LOAD_SQL = f"SELECT report_id, {', '.join(REPORT_COLUMNS)} FROM {PARSED_LINES_SQL} WHERE status = 'accepted'"


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines with a rejection reason so the provider can fix them."""
    return quarantine_lines(
        load_archived_lines(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


CSV_REJECTED_LINES_SQL = f"""
SELECT line_id, file_name, status AS reason, bad_field, line_text FROM {PARSED_LINES_SQL} WHERE status LIKE 'bad%'
"""


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema to find numeric columns that would be read as strings due to invalid values."""
    return infer_field_types(load_archived_lines(spark, data_dir))


CSV_INFERRED_TYPES_SQL = rf"""
WITH fields AS (
    SELECT file_name, generate_subscripts(texts, 1)::INT AS field_no, nullif(unnest(texts), '') AS text
    FROM {_SPLIT_LINES_SQL}
)
SELECT file_name, field_no, {[field.header for field in STANDARD_LAYOUT.fields]}[field_no] AS field_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(text AS INT)) FILTER (regexp_full_match(text, '{_INTEGER_PATTERN}')) THEN 'int'
           WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '{_INTEGER_PATTERN}')) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(text, '{_DECIMAL_PATTERN}|NaN')) THEN 'double'
           WHEN count({valid_time_sql("text")}) FILTER (regexp_full_match(text[20:], '(\.[0-9]{{1,9}})?'))
               THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(*) FILTER (text IS NULL) AS empty_count, count(*) FILTER (text IN {MISSING_TOKENS}) AS token_count
FROM fields GROUP BY file_name, field_no
"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each source file by ingestion outcome."""
    return audit_files(load_archived_lines(spark, data_dir))


CSV_FILE_AUDIT_SQL = f"""
WITH lines AS (
    SELECT *, status = 'accepted' AND report_id NOTNULL AND {" NOTNULL AND ".join(REPORT_COLUMNS)} NOTNULL AS complete
    FROM {PARSED_LINES_SQL}
)
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status LIKE 'bad%') AS rejected,
       count(*) FILTER (status = 'accepted' AND NOT complete) AS incomplete,
       count(*) FILTER (complete AND severity IN (1, 2)) AS mild,
       count(*) FILTER (complete AND severity IN (3, 4)) AS severe,
       count(*) FILTER (complete AND severity NOT BETWEEN 1 AND 4) AS other_severity,
       first(is_header ORDER BY line_id) AS starts_with_header
FROM lines GROUP BY file_name
"""


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accidents table to CSV and read it back."""
    return export_history(
        load_table(spark, data_dir, "accidents"), create_scratch_folder(spark, "export")
    )


_ROUNDTRIP_TEMPLATES = {
    "string": "nullif({0}, '') AS {0}",
    "double": "if(isnan({0}), NULL, {0}) AS {0}",
    "int": "{0}",
}

CSV_EXPORT_ROUNDTRIP_SQL = f"""
SELECT accident_id, {", ".join(_ROUNDTRIP_TEMPLATES[dtype].format(name) for name, dtype in REPORT_COLUMNS.items())} FROM accidents
"""
