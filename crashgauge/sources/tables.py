"""Read and write Parquet tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.times import as_utc
from crashgauge.schema import TABLE_SCHEMAS, require_columns
from crashgauge.session import map_concurrently
from crashgauge.sources.folders import new_version, create_scratch_folder

# (stored type, expected type) pairs to cast on read, since other writers often use a different numeric width.
_ALLOWED_CASTS = {
    ("int", "bigint"),
    ("bigint", "int"),
    ("smallint", "int"),
    ("tinyint", "int"),
    ("float", "double"),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` and validate them against the schema of input table ``name``.

    Numeric columns of a different width are cast, and timestamps without a time zone are interpreted as UTC.
    """
    expected_schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    for column, stored_type in df.dtypes:
        type_pair = (stored_type, expected_schema.get(column))
        if type_pair in _ALLOWED_CASTS:
            df = df.withColumn(column, F.col(column).cast(expected_schema[column]))
        elif type_pair == ("timestamp_ntz", "timestamp"):
            df = df.withColumn(column, as_utc(F.col(column)))
    require_columns(df, expected_schema, f"{name} at {path}")
    return df if df.columns == list(expected_schema) else df.select(*expected_schema)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialise a frequently read DataFrame in the shared folder for the lifetime of the application.

    Parquet is smaller than a checkpoint, and several times faster to read.
    """
    return save_table(df, f"{create_scratch_folder(df.sparkSession, 'table')}/rows")


def save_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``<folder>/<name>``, and return DataFrames that read them back."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: save_table(tables[name], f"{folder}/{name}"), tables
    )


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish one table as the new version of a job's output and return a DataFrame that reads it back."""
    with new_version(df.sparkSession, output_dir) as version_dir:
        return save_table(df, f"{version_dir}/{name}")
