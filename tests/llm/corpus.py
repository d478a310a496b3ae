"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from crashgauge.session import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "\x00",
    "Ünï 😀 cödé KK İ",
    "two words",
    "line\r\nbreak ",
)

_SYLLABLES = "an be co da el fi go hu in ja ko lu me no pa ri so tu ve wi".split()


def generate_text(seed, num_words):
    """Generate sentences of random pseudo-words mixed with a few stop words."""
    rng = random.Random(seed)

    def generate_word(index):
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(["the", "of", "and", stem, stem, stem, stem, stem]) + "." * (
            index % 11 == 10
        )

    return " ".join(map(generate_word, range(num_words)))


def make_document_rows(texts, source=lambda doc_id: f"src{doc_id % 3}"):
    """Build rows matching ``DOCUMENTS_SCHEMA``, using each text's index as its ``doc_id``."""
    return [
        (n, text, "en", source(n), None if text is None else len(text))
        for n, text in enumerate(texts)
    ]


def documents(spark, texts, **options):
    """Create a documents DataFrame from ``texts`` using ``make_document_rows``."""
    return create_small_dataframe(
        spark, make_document_rows(texts, **options), DOCUMENTS_SCHEMA
    )


def read_table_rows(data_dir, name):
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder, document_rows=(), labels=(), pages=(), embeddings=()):
    """Write the given row tuples as Parquet tables in ``folder`` and return its path."""
    string, int64 = pa.string(), pa.int64()
    tables = {
        "documents": (
            document_rows,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "labels": (labels, {"doc_id": int64, "quality": pa.int32()}),
        "pages": (pages, {"page_id": int64, "url": string, "html": string}),
        "embeddings": (
            embeddings,
            {"vec_id": int64, "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, columns) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def collect_rows_by_id(df, key_column="doc_id"):
    """Collect a DataFrame's rows as dicts indexed by ``key_column``, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


# These settings make Spark plan joins on a few thousand rows as it would for very large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}
