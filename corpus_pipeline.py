"""Corpus pipeline from raw documents to token IDs: filter by quality, deduplicate, redact, mix sources and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Null text is treated
as empty, and empty input produces empty output. See the individual operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.llm.mixing import apply_mix, cycled_weights, plan_mix
from crashgauge.llm.piece_coding import read_model
from crashgauge.llm.quality import drop_low_quality
from crashgauge.llm.queries import (
    read_corpus_table,
    train_quality_model,
    tokenize_documents,
)
from crashgauge.llm.secret_scan import REDACTED, ScanCache, redact_secrets
from crashgauge.llm.simhash import drop_near_duplicates
from crashgauge.sources.folders import create_scratch_folder
from crashgauge.sources.tables import save_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All documents are kept if there are no training labels."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    redacted_df = redact_secrets(
        docs, ScanCache(spark, create_scratch_folder(spark, "ledger"))
    )
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their original ID."""
    return apply_mix(docs, plan_mix(docs, cycled_weights()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs."""
    return tokenize_documents(docs, read_model())


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
