"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.llm.columns import text_or_empty
from crashgauge.llm.license_scan import scan_licenses
from crashgauge.llm.license_texts import FAMILY_NAMES
from crashgauge.llm.main_text import (
    fit_block_tree,
    build_labelled_blocks,
    extract_main_text,
)
from crashgauge.llm.mixing import cycled_weights, plan_mix
from crashgauge.llm.piece_coding import encode, read_model
from crashgauge.llm.quality import QualityModel, fit_quality, with_quality
from crashgauge.llm.search import quantised, top_k
from crashgauge.llm.secret_scan import GENERIC_RULES, ScanCache, scan_versions
from crashgauge.llm.sharding import with_shards, write_shards
from crashgauge.llm.simhash import near_duplicate_groups
from crashgauge.sources.folders import create_scratch_folder

VECTOR_SCALE = 256
QUERY_ID_STRIDE = 50
NEIGHBOURS = 5
SHARDS = 8
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of document ids held out from training to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on the quality labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~held_out()
    )
    return fit_quality(
        docs, train_labels.select("doc_id", F.col("quality").alias("label"))
    )


def tokenize_documents(docs: DataFrame, model_bytes: bytes) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the fields produced by ``encode``, and ``n_tokens``."""
    encoded = docs.select(
        "doc_id", encode(text_or_empty(), model_bytes).alias("encoded")
    ).select("doc_id", "encoded.*")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = with_quality(docs, train_quality_model(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret findings as ``kind:start:end``, plus counts and a digest for the generic rules."""
    cache = ScanCache(spark, create_scratch_folder(spark, "ledger"))
    generic_findings = F.filter(
        "findings", lambda finding: finding["rule"] < len(GENERIC_RULES)
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scan_versions(read_corpus_table(spark, data_dir, "documents"), cache).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in GENERIC_RULES),
        F.sha2(format_spans(generic_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = fit_block_tree(build_labelled_blocks(spark))
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), tree, keep=("page_id", "url")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th id by quantised inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), vectors, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, then read back each document's shard, slot, text size and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = with_shards(docs, SHARD_DIMENSIONS, SHARDS, weight=F.col("n_chars"))
    return write_shards(
        sharded, SHARD_DIMENSIONS, create_scratch_folder(spark, "shards")
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest similarity and positions of common license family mentions."""
    family_spans = F.filter("spans", lambda span: span["template"] < len(FAMILY_NAMES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_spans).cast("bigint").alias("n_base"),
        F.array_min(family_spans["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(family_spans["first_word"]).cast("bigint").alias("last_word"),
        format_labels(family_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with a parity check and round-trip decoding."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), read_model()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix with source weights 5, 2, 1."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), cycled_weights())
    sampled_word_count = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )
