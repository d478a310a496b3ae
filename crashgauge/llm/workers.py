"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from crashgauge.sources.folders import create_scratch_folder, write_bytes

SLICE_BYTES = 2**20
SLICE_ROWS = 64

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "crashgauge-workers.zip"
_SHIPPING_LOCK = Lock()


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to Python workers when running from a checkout that the executors do not have.

    Does nothing when running from an archive passed with ``--py-files``, which Spark has already distributed.
    """
    with _SHIPPING_LOCK:
        if _PACKAGE.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE}"
            write_bytes(spark, path, _zip_sources())
            spark.sparkContext.addPyFile(path)


def _sanitize_utf8(array: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD. Spark allows arbitrary bytes in strings, but Python rejects them."""
    try:
        array.validate(full=True)
    except pa.ArrowInvalid:
        raw_values = array.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [value and value.decode(errors="replace") for value in raw_values],
            array.type,
        )
    return array


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` to the input columns as an Arrow UDF, one batch at a time."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*map(_sanitize_utf8, arrays))

    ship_library(SparkSession.active())
    return F.arrow_udf(apply, return_type)(*inputs)


def apply_row_udf(
    func: Callable[..., object], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` row by row in an Arrow UDF, for functions that vectorise within a single text.

    At most ``SLICE_ROWS`` rows are converted to Python objects at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(arrays[0]), SLICE_ROWS):
            values = (array.slice(start, SLICE_ROWS).to_pylist() for array in arrays)
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return apply_batch_udf(apply, return_type, *inputs)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` bytes. A longer text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique(
        (lengths.cumsum() - lengths) // SLICE_BYTES, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=False):
        yield texts[start:end]


def map_runs(
    df: DataFrame,
    find_run_starts: Callable[[pa.RecordBatch], np.ndarray],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func`` with Arrow batches of complete runs of consecutive rows, and the start offsets of those runs.

    This handles many small groups without the overhead of one call per group. Run length must be bounded.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_run = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*pending_run, batch])
            starts = find_run_starts(combined)
            pending_run = [combined.slice(starts[-1])]
            if len(starts) > 1:
                yield func(combined.slice(0, starts[-1]), starts[:-1])
        for last_run in pending_run:
            yield func(last_run, find_run_starts(last_run))

    ship_library(df.sparkSession)
    return df.mapInArrow(apply, schema)
