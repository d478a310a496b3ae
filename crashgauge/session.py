"""Spark session setup and helpers for configuration, checkpointing and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 4

_SESSION_LOCK = RLock()
_PARALLELISM_KEY = "spark.default.parallelism"
_NARROWED_BLOCKS: list[SparkSession] = []


def build_session(app_name: str = "crashgauge") -> SparkSession:
    """Build a Spark session for the CLI. Master, memory and partition counts are left to spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "WARN"))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config for a short block. Holds a lock so that threads cannot restore each other's values."""
    with _SESSION_LOCK:
        previous_values = {name: spark.conf.get(name, None) for name in values}
        try:
            for name, value in values.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def one_reducer_per_core(spark: SparkSession) -> Iterator[None]:
    """Set ``spark.default.parallelism`` while any such block runs, unless the application has set it itself.

    Without it, MLlib's shuffles have a reducer per input partition, so their blocks grow with the square of the input.
    """
    sc = spark.sparkContext
    with _SESSION_LOCK:
        owns_setting = bool(_NARROWED_BLOCKS) or not sc._conf.contains(_PARALLELISM_KEY)
        if owns_setting:
            sc._conf.set(_PARALLELISM_KEY, str(sc.defaultParallelism))
            _NARROWED_BLOCKS.append(spark)
    try:
        yield
    finally:
        with _SESSION_LOCK:
            if owns_setting:
                _NARROWED_BLOCKS.pop()
                if not _NARROWED_BLOCKS:
                    sc._conf._jconf.remove(_PARALLELISM_KEY)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_driver_memory_bytes(spark: SparkSession) -> int:
    """Return the driver's maximum JVM heap size in bytes."""
    return getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def remove_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a folder for deletion when the Spark application exits. Use only for folders this library just created."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SESSION_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="crashgauge-")
            remove_on_exit(spark, folder)
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder. The data survives executor loss and is deleted on application exit."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    remove_on_exit(
        rows.sparkSession,
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently to improve cluster utilisation when stages are short.

    If an action fails, running actions finish and pending ones are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent job steps concurrently and return their results in input order."""
    return list(
        map_concurrently(spark, lambda action: action(), actions, len(actions)).values()
    )
