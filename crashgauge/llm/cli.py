"""Command-line interface with one Parquet-to-Parquet subcommand per corpus operator.

Each command writes a new version to its output folder, so an interrupted run leaves the last successful output intact.
To chain commands, pass any input as ``<output>/@current/<table>``.
"""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.llm.columns import text_or_empty
from crashgauge.llm.fingerprints import fingerprint
from crashgauge.llm.license_scan import scan_licenses
from crashgauge.llm.main_text import (
    fit_block_tree,
    build_labelled_blocks,
    extract_main_text,
)
from crashgauge.llm.mixing import MAX_EPOCHS, apply_mix, named_weights, plan_mix
from crashgauge.llm.piece_coding import decode, read_model
from crashgauge.llm.quality import (
    THRESHOLD,
    QualityModel,
    TrainingConfig,
    drop_low_quality,
    fit_quality,
)
from crashgauge.llm.queries import (
    NEIGHBOURS,
    SHARD_DIMENSIONS,
    SHARDS,
    VECTOR_SCALE,
    tokenize_documents,
)
from crashgauge.llm.search import quantised, top_k
from crashgauge.llm.secret_scan import ScanCache, redact_secrets, scan_versions
from crashgauge.llm.sharding import with_shards, write_shards
from crashgauge.llm.simhash import RADIUS, SHINGLE_WORDS, drop_near_duplicates
from crashgauge.session import build_session
from crashgauge.sources.folders import new_version, require_version, resolve
from crashgauge.sources.tables import publish_table

_MODEL_FILE = "quality.npz"


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, separator, weight = text.rpartition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form source=weight")
    return source, float(weight)


_ARGUMENTS = {
    "documents": {"help": "Parquet with doc_id and text"},
    "pages": {"help": "Parquet with page_id, url and html"},
    "labels": {
        "help": "Parquet with doc_id and quality, which is 1 for good and 0 for bad"
    },
    "tokens": {"help": "Parquet with doc_id and token_ids"},
    "queries": {"help": "Parquet with vec_id and embedding"},
    "candidates": {"help": "Parquet with vec_id and embedding"},
    "model": {"help": "the output of train-quality"},
    "ledger": {
        "help": "the folder that remembers what was scanned; name the same one in every run"
    },
    "output": {"help": "the folder that gets a new version"},
    "--threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "the least score that is kept",
    },
    "--shingle-words": {
        "type": int,
        "default": SHINGLE_WORDS,
        "help": "the words per shingle",
    },
    "--radius": {
        "type": int,
        "default": RADIUS,
        "help": "the most bits in which near duplicates differ",
    },
    "--path": {
        "nargs": "+",
        "default": ["doc_id"],
        "help": "the columns that name a version",
    },
    "--weights": {
        "nargs": "+",
        "type": _parse_source_weight,
        "required": True,
        "help": "source=weight, for each source",
    },
    "--budget-share": {
        "type": float,
        "default": 1.0,
        "help": "the words of the mix, as a share of all words",
    },
    "--max-epochs": {
        "type": int,
        "default": MAX_EPOCHS,
        "help": "the most copies of one document",
    },
    "--tokenizer": {
        "help": "a SentencePiece model file; by default the standard one in TOKENIZER_DIR"
    },
    "--dimensions": {
        "nargs": "+",
        "default": SHARD_DIMENSIONS,
        "help": "the columns on which files can be pruned",
    },
    "--shards": {"type": int, "default": SHARDS, "help": "the number of shards"},
    "--neighbours": {
        "type": int,
        "default": NEIGHBOURS,
        "help": "the results per query",
    },
    "--scale": {
        "type": int,
        "default": VECTOR_SCALE,
        "help": "the steps per unit to which components are rounded",
    },
    "--skip-own": {
        "action": "store_true",
        "help": "leave out the candidate that has the query's id",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED, "help": "decides every draw"},
}


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(resolve(spark, path))


def _extract(spark: SparkSession, given: Namespace) -> None:
    """Extract the main text of each web page as a document."""
    main_text_df = extract_main_text(
        _read(spark, given.pages),
        fit_block_tree(build_labelled_blocks(spark)),
        keep=("page_id", "url"),
    )
    publish_table(
        main_text_df.withColumnRenamed("page_id", "doc_id"), given.output, "documents"
    )


def _train_quality(spark: SparkSession, given: Namespace) -> None:
    """Fit the quality classifier on labelled documents, and store it."""
    labels_df = _read(spark, given.labels).select(
        "doc_id", F.col("quality").alias("label")
    )
    model = fit_quality(
        _read(spark, given.documents), labels_df, TrainingConfig(seed=given.seed)
    )
    if not model.trained_rows:
        raise ValueError(
            f"no document of {given.documents} has a label in {given.labels}"
        )
    with new_version(spark, given.output) as version_dir:
        model.save(spark, f"{version_dir}/{_MODEL_FILE}")


def _filter(spark: SparkSession, given: Namespace) -> None:
    """Drop the documents that a stored quality classifier rejects."""
    model = QualityModel.load(
        spark, f"{require_version(spark, given.model)}/{_MODEL_FILE}"
    )
    publish_table(
        drop_low_quality(_read(spark, given.documents), model, given.threshold),
        given.output,
        "documents",
    )


def _deduplicate(spark: SparkSession, given: Namespace) -> None:
    """Keep one document per cluster of near duplicates."""
    deduplicated_df = drop_near_duplicates(
        _read(spark, given.documents), given.shingle_words, given.radius
    )
    publish_table(deduplicated_df, given.output, "documents")


def _fingerprint(spark: SparkSession, given: Namespace) -> None:
    """Compute a fingerprint for each document; identical texts get the same fingerprint."""
    fingerprints_df = _read(spark, given.documents).select(
        "doc_id", fingerprint(text_or_empty()).alias("fingerprint")
    )
    publish_table(fingerprints_df, given.output, "fingerprints")


def _scan_secrets(spark: SparkSession, given: Namespace) -> None:
    """List the secrets in every document version, scanning only content not already cached in the ledger."""
    findings_df = scan_versions(
        _read(spark, given.documents), ScanCache(spark, given.ledger), given.path
    )
    publish_table(findings_df, given.output, "findings")


def _redact(spark: SparkSession, given: Namespace) -> None:
    """Replace every secret with a redaction marker."""
    redacted_df = redact_secrets(
        _read(spark, given.documents), ScanCache(spark, given.ledger), given.path
    )
    publish_table(redacted_df, given.output, "documents")


def _scan_licenses(spark: SparkSession, given: Namespace) -> None:
    """List the license names and notices in every document."""
    publish_table(
        scan_licenses(_read(spark, given.documents)), given.output, "licenses"
    )


def _mix(spark: SparkSession, given: Namespace) -> None:
    """Downsample or upsample documents to match the given weight for each value of the source column."""
    docs_df = _read(spark, given.documents)
    plan = plan_mix(
        docs_df,
        named_weights(dict(given.weights)),
        given.budget_share,
        given.max_epochs,
        given.seed,
    )
    publish_table(apply_mix(docs_df, plan), given.output, "documents")


def _encode(spark: SparkSession, given: Namespace) -> None:
    """Encode documents as SentencePiece token IDs."""
    publish_table(
        tokenize_documents(_read(spark, given.documents), read_model(given.tokenizer)),
        given.output,
        "tokens",
    )


def _decode(spark: SparkSession, given: Namespace) -> None:
    """Decode SentencePiece token IDs back into documents."""
    text = decode(F.col("token_ids"), read_model(given.tokenizer)).alias("text")
    publish_table(
        _read(spark, given.tokens).select("doc_id", text), given.output, "documents"
    )


def _shard(spark: SparkSession, given: Namespace) -> None:
    """Write shards whose files can be pruned on several columns."""
    sharded_df = with_shards(
        _read(spark, given.documents), given.dimensions, given.shards
    )
    write_shards(sharded_df, given.dimensions, given.output)


def _search(spark: SparkSession, given: Namespace) -> None:
    """Find the top-k candidates for each query by inner product."""
    vector = quantised(F.col("embedding"), given.scale).alias("vector")
    queries_df, candidates_df = (
        _read(spark, path).select("vec_id", vector)
        for path in (given.queries, given.candidates)
    )
    publish_table(
        top_k(queries_df, candidates_df, given.neighbours, given.skip_own),
        given.output,
        "neighbours",
    )


_COMMANDS = {
    "extract": (_extract, "pages", "output"),
    "train-quality": (_train_quality, "documents", "labels", "output", "--seed"),
    "filter": (_filter, "documents", "model", "output", "--threshold"),
    "deduplicate": (_deduplicate, "documents", "output", "--shingle-words", "--radius"),
    "fingerprint": (_fingerprint, "documents", "output"),
    "scan-secrets": (_scan_secrets, "documents", "ledger", "output", "--path"),
    "redact": (_redact, "documents", "ledger", "output", "--path"),
    "scan-licenses": (_scan_licenses, "documents", "output"),
    "mix": (
        _mix,
        "documents",
        "output",
        "--weights",
        "--budget-share",
        "--max-epochs",
        "--seed",
    ),
    "encode": (_encode, "documents", "output", "--tokenizer"),
    "decode": (_decode, "tokens", "output", "--tokenizer"),
    "shard": (_shard, "documents", "output", "--dimensions", "--shards"),
    "search": (
        _search,
        "queries",
        "candidates",
        "output",
        "--neighbours",
        "--scale",
        "--skip-own",
    ),
}


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. The parsed namespace exposes the selected handler as ``run``."""
    parser = ArgumentParser(
        "crashgauge.llm",
        description="From text corpora to training data, on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(f"crashgauge.llm {args.command}"), args)
