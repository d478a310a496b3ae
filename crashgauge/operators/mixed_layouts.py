"""Parse CSV files with different headers into one merged schema, matching fields by name."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.csv_text import (
    is_missing,
    is_record,
    parse_value,
    record_fields,
    unquoted,
    written_fields,
)
from crashgauge.operators.basics import (
    broadcast_if_small,
    compute_once,
    first_row_per_partition,
)
from crashgauge.operators.records import FIELDS_PER_STEP, type_fields
from crashgauge.schema import SchemaError
from crashgauge.session import settings
from crashgauge.sources.csv_files import STANDARD_LAYOUT, Field, Layout
from crashgauge.sources.tables import scratch_table

MAX_FIELDS = 1_000
# Maximum number of paths to list in a file-pruning filter, which avoids opening the other files.
MAX_NAMED_FILES = 10_000

# An extra field gets the first of these types that parses all its values, falling back to string.
_INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp")
_RESERVED_COLUMNS = (
    "file_name",
    "line_text",
    "is_header",
    "bad_field",
    "reason",
    "status",
    "field_count",
    "complete",
)

# The file open cost equals the maximum partition size, so Spark never packs two files into one partition.
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.openCostInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class MixedRecords(NamedTuple):
    """The merged layout of all files, and the records parsed with it."""

    layout: Layout
    parsed: DataFrame


def _contains_known_field_name(line: Column) -> Column:
    names_regex = "|".join(map(re.escape, STANDARD_LAYOUT.headers))
    initials = re.escape("".join(header[0] for header in STANDARD_LAYOUT.headers))
    return F.concat(F.lit(","), line, F.lit(",")).rlike(
        f',"?(?=[{initials}])(?:{names_regex})"?,'
    ) & is_record(line)


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return the ``header`` (first record containing a known field name) and its field ``names`` per ``file_path``."""
    line = F.col("line_text")
    return (
        records.withColumn("place", F.monotonically_increasing_id())
        .filter(_contains_known_field_name(line))
        .groupBy("file_path")
        .agg(F.min_by(line, "place").alias("header"))
        .withColumn("names", record_fields(F.col("header")))
    )


def read_headers(records: DataFrame) -> DataFrame:
    """Read the headers for ``parse_mixed``, scanning each file only up to its header.

    The records must come directly from ``read_records``. Once stored or repartitioned, a task may span several files.
    """
    with settings(records.sparkSession, _ONE_FILE_PER_TASK_CONF):
        return scratch_table(
            _extract_headers(
                first_row_per_partition(
                    records.filter(_contains_known_field_name(F.col("line_text")))
                )
            )
        )


def _collect_extra_headers(headers: DataFrame) -> list[str]:
    names = headers.select(F.explode("names")).distinct().take(MAX_FIELDS + 1)
    if len(names) > MAX_FIELDS:
        raise SchemaError(f"the headers name more than {MAX_FIELDS} fields")
    return sorted({name for (name,) in names}.difference(STANDARD_LAYOUT.headers))


def _align_to_headers(
    records: DataFrame, headers: DataFrame, field_names: Sequence[str], how: str
) -> DataFrame:
    """Join records to their headers. ``_fields`` follows ``field_names``, or is null if the field count mismatches."""
    positions = F.transform(
        F.lit(list(field_names)),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    files = headers.select(
        "file_path",
        "header",
        positions.alias("places"),
        F.array_size("names").alias("field_count"),
    )

    line = F.col("line_text")
    is_header = line.eqNullSafe(F.col("header"))
    joined_df = records.join(
        broadcast_if_small(files, bounded_by=headers), "file_path", how
    )
    split_df = compute_once(
        joined_df, is_header=is_header, own=F.when(~is_header, written_fields(line))
    )

    # Per-field expressions support code generation, whereas a higher-order array function would be interpreted.
    starts = range(0, len(field_names), FIELDS_PER_STEP)
    for start in starts:
        batch = range(start, min(start + FIELDS_PER_STEP, len(field_names)))
        raw_fields = {
            f"written_{i}": F.coalesce(F.get("own", F.get("places", i)), F.lit(""))
            for i in batch
        }
        unquoted_fields = {
            f"texts_{start}": F.array(*(unquoted(F.col(name)) for name in raw_fields))
        }
        split_df = compute_once(
            compute_once(split_df, **raw_fields), **unquoted_fields
        ).drop(*raw_fields)
    fields = F.when(
        F.array_size("own") == F.col("field_count"),
        F.concat(*(f"texts_{start}" for start in starts)),
    )
    return compute_once(split_df, _fields=fields).select(
        "file_name", line, "is_header", "field_count", "_fields"
    )


def _infer_extra_types(
    records: DataFrame, headers: DataFrame, extras: list[str]
) -> list[str]:
    """Infer each extra field's type from all its values, ignoring files with no extra fields."""
    headers = headers.filter(F.arrays_overlap("names", F.lit(extras)))
    paths = [path for (path,) in headers.select("file_path").take(MAX_NAMED_FILES + 1)]
    if len(paths) <= MAX_NAMED_FILES:
        records = records.filter(F.col("file_path").isin(paths))

    text = F.col("text")
    candidate_types = (
        F.when(F.every(parse_value(text, dtype).isNotNull()), dtype)
        for dtype in _INFERRED_TYPES
    )
    values = _align_to_headers(records, headers, extras, "inner").select(
        F.posexplode("_fields").alias("position", "text")
    )
    dtypes = dict(
        values.filter(~is_missing(text))
        .groupBy("position")
        .agg(F.coalesce(*candidate_types))
        .collect()
    )
    return [dtypes.get(position) or "string" for position in range(len(extras))]


def _build_extended_layout(extras: Iterable[tuple[str, str]]) -> Layout:
    fields = list(STANDARD_LAYOUT.fields)
    used_names = {*STANDARD_LAYOUT.columns, *_RESERVED_COLUMNS}
    for header, dtype in extras:
        column = "_".join(re.findall("[a-z0-9]+", header.lower()))
        while column in used_names or not column[:1].isalpha():
            column = f"extra_{column}"
        used_names.add(column)
        fields.append(Field(header, column, dtype))
    return Layout(tuple(fields), multi_line=True)


def parse_mixed(records: DataFrame, headers: DataFrame | None = None) -> MixedRecords:
    """Parse the output of ``read_records`` like ``parse_lines``, but using each file's own header.

    Fields missing from a file are null. Extra fields follow the standard ones, sorted by name, with types inferred
    across all files. ``field_count`` is the number of fields in the source file, and ``complete`` is true if none of
    those fields is null in the record. All records from a file without a header are rejected.

    If ``headers`` from ``read_headers`` is not provided, finding them requires a full scan of the records.
    """
    if headers is None:
        headers = scratch_table(_extract_headers(records))
    extras = _collect_extra_headers(headers)
    layout = _build_extended_layout(
        zip(
            extras,
            _infer_extra_types(records, headers, extras) if extras else [],
            strict=True,
        )
    )
    aligned_df = _align_to_headers(records, headers, layout.headers, "left")
    non_null_count = F.array_size(
        F.array_remove(F.array(*map(F.isnotnull, layout.columns)), False)
    )
    return MixedRecords(
        layout,
        type_fields(aligned_df, layout).withColumn(
            "complete", non_null_count == F.col("field_count")
        ),
    )
