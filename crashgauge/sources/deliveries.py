"""File stream sources for reading an inbox folder and replaying an archived table."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NUM_DELIVERIES = 3
QUANTILE_ACCURACY = 100


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(inbox_dir)


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into similarly sized batches by ``arrival_column``, which must be a non-null timestamp or number."""
    if num_deliveries == 1:
        return [df]
    arrival = F.col(arrival_column)
    dtype = df.schema[arrival_column].dataType
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = (
        df.select(
            F.percentile_approx(arrival.cast("bigint"), quantiles, QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    conditions = [
        F.lit(False),
        *(arrival < F.lit(boundary).cast(dtype) for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(conditions)
    ]


def replay_as_stream(
    df: DataFrame,
    arrival_column: str,
    inbox_dir: str,
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Write an archived table to a new inbox folder and stream it back in about ``num_deliveries`` micro-batches.

    Use this to backfill a new stream with historical data.
    """
    spark = df.sparkSession
    for delivery_df in split_by_arrival(df, arrival_column, num_deliveries):
        delivery_df.write.mode("append").parquet(inbox_dir)
    num_files = len(spark.read.schema(df.schema).parquet(inbox_dir).inputFiles())
    return read_inbox(
        spark, inbox_dir, df.schema, math.ceil(num_files / num_deliveries)
    )
