"""Column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this does not depend on locale or Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def lookup_range(lower_bounds_df: DataFrame, **key_cols: Column) -> Column:
    """Look up the range containing the key and return its row of ``lower_bounds_df`` as a struct.

    A key below every bound maps to the first row. The keyword names are the sort columns of ``lower_bounds_df``, with
    nulls ordered first. The table is embedded in the query plan as a literal and binary searched, so its size must be
    bounded by a parameter, such as a file or cell count.
    """
    payload_cols = [name for name in lower_bounds_df.columns if name not in key_cols]
    sorted_bounds_df = lower_bounds_df.agg(
        F.sort_array(F.collect_list(F.struct(*key_cols, *payload_cols))).alias("starts")
    )
    bounds_json, num_bounds = sorted_bounds_df.select(
        F.to_json("starts"), F.size("starts")
    ).first()
    bounds = F.from_json(F.lit(bounds_json), sorted_bounds_df.schema["starts"].dataType)
    search_key = F.struct(*(value.alias(name) for name, value in key_cols.items()))

    def advance(index: Column, step: Column) -> Column:
        lower_bound = F.struct(
            *(F.get(bounds, index + step)[name].alias(name) for name in key_cols)
        )
        return F.when(
            (index + step < num_bounds) & (lower_bound <= search_key), index + step
        ).otherwise(index)

    steps = [2**power for power in range(num_bounds.bit_length(), -1, -1)]
    return F.get(bounds, F.aggregate(F.lit(steps), F.lit(0), advance))
