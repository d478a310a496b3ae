"""Command-line interface with subcommands for batch jobs, streaming jobs and named queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from crashgauge.functions.chance import DEFAULT_SEED
from crashgauge.jobs import (
    calibration,
    ingest,
    modelling,
    preparation,
    promotion,
    revisions,
    scoring,
)
from crashgauge.models.training import STANDARD_MODELS
from crashgauge.models.tuning import STANDARD_GRID, Grid
from crashgauge.operators.balancing import DEFAULT_SAMPLE_SIZE
from crashgauge.operators.model_input import build_model_input
from crashgauge.operators.weather import standard_weather_groups
from crashgauge.plans.catalog import discover_queries
from crashgauge.reporting import log, report
from crashgauge.schema import TABLE_SCHEMAS, to_ddl
from crashgauge.session import build_session
from crashgauge.sources.csv_files import (
    STANDARD_LAYOUT,
    Layout,
    infer_layout,
    read_lines,
)
from crashgauge.sources.deliveries import read_inbox
from crashgauge.sources.folders import resolve
from crashgauge.sources.tables import publish_table, read_table
from crashgauge.streaming import intake, monitors
from crashgauge.streaming.job import StreamJob
from crashgauge.streaming.revisions import revised_severity_counts

MAX_DISPLAY_ROWS = 40

_ARGUMENTS = {
    "csv": {
        "help": "a CSV file, folder or pattern; <output>/@current/<table> names what another job wrote last"
    },
    "accidents": {"help": "the history, as Parquet"},
    "accident_updates": {"help": "later versions of reports, as Parquet"},
    "new_accidents": {"help": "reports that await a severity, as Parquet"},
    "score_runs": {"help": "the scoring runs and their thresholds, as Parquet"},
    "models": {"help": "the output folder of the command train"},
    "score_log": {"help": "scores of earlier runs, as Parquet"},
    "calibrations": {"help": "the output folder of the command calibrate"},
    "inbox": {"help": "the folder in which deliveries arrive"},
    "output": {"help": "the job's own folder"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "a folder of input tables, each as <table>.parquet"},
    "--output": {
        "help": "write the result to this folder, besides showing its first rows"
    },
    "--weather-groups": {
        "metavar": "PATH",
        "help": "a grouping rule, as Parquet, in place of the standard one",
    },
    "--merged": {
        "action": "store_true",
        "help": "the history is the output folder of the command merge",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "take the fields from the header instead of the standard 17",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--size": {
        "type": int,
        "default": DEFAULT_SAMPLE_SIZE,
        "help": "rows in the sample (default %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of all draws (default %(default)s)",
    },
    "--trees": {
        "type": int,
        "nargs": "+",
        "default": STANDARD_GRID.tree_counts,
        "help": "forest sizes to try",
    },
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": STANDARD_GRID.depths,
        "help": "tree depths to try",
    },
    "--folds": {
        "type": int,
        "default": STANDARD_GRID.folds,
        "help": "cross-validation folds (default %(default)s)",
    },
    "--keep-copies-together": {
        "action": "store_true",
        "help": "put equal rows on the same side of the split",
    },
    "--kinds": {
        "nargs": "+",
        "choices": STANDARD_MODELS,
        "default": STANDARD_MODELS,
        "help": "which models",
    },
    "--tuned": {
        "action": "store_true",
        "help": "use the forest in the output folder of the command tune",
    },
    "--serving": {
        "action": "store_true",
        "help": "use the model that first-model or retrain put into service",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, say every '1 minute', instead of catching up once",
    },
}

_HISTORY_ARGS = ("accidents", "--merged")
_LAYOUT_ARGS = ("--infer-schema", "--multi-line")
_TUNING_ARGS = ("--weather-groups", "--seed", "--trees", "--depths", "--folds")
_COMPARISON_ARGS = (*_LAYOUT_ARGS, *_TUNING_ARGS, "--keep-copies-together")


def _table(spark: SparkSession, given: Namespace, name: str) -> DataFrame:
    return read_table(spark, resolve(spark, getattr(given, name)), name)


def _read_inbox(spark: SparkSession, given: Namespace, name: str) -> DataFrame:
    return read_inbox(spark, given.inbox, to_ddl(TABLE_SCHEMAS[name]))


def _load_weather_groups(spark: SparkSession, given: Namespace) -> DataFrame:
    return (
        _table(spark, given, "weather_groups")
        if given.weather_groups
        else standard_weather_groups(spark)
    )


def _load_history(spark: SparkSession, given: Namespace) -> DataFrame:
    return (
        revisions.read_merged_history(spark, given.accidents)
        if given.merged
        else _table(spark, given, "accidents")
    )


def _load_model_input(spark: SparkSession, given: Namespace) -> DataFrame:
    return build_model_input(
        _load_history(spark, given), _load_weather_groups(spark, given)
    )


def _resolve_csv_source(spark: SparkSession, given: Namespace) -> tuple[str, Layout]:
    path = resolve(spark, given.csv)
    if given.infer_schema:
        return path, infer_layout(spark, path, given.multi_line)
    return path, replace(STANDARD_LAYOUT, multi_line=given.multi_line)


def _build_param_grid(given: Namespace) -> Grid:
    return Grid(tuple(given.trees), tuple(given.depths), given.folds)


def _run_streaming_job(job: StreamJob, given: Namespace) -> None:
    if given.every:
        job.start(processingTime=given.every).awaitTermination()
    else:
        report("Result so far", job.catch_up(), limit=MAX_DISPLAY_ROWS)


def _load(spark: SparkSession, given: Namespace) -> None:
    """Load accident CSV into a typed table and quarantine malformed lines."""
    path, layout = _resolve_csv_source(spark, given)
    ingest.load_csv(spark, path, given.output, layout)


def _load_mixed(spark: SparkSession, given: Namespace) -> None:
    """Load CSV files with extra, missing or reordered columns into one typed table."""
    ingest.load_mixed_csv(spark, resolve(spark, given.csv), given.output)


def _export(spark: SparkSession, given: Namespace) -> None:
    """Export the accident history as CSV."""
    ingest.export_history(_load_history(spark, given), given.output)


def _prepare(spark: SparkSession, given: Namespace) -> None:
    """Draw a class-balanced sample of mild and severe accidents from raw CSV and write it as CSV."""
    path, layout = _resolve_csv_source(spark, given)
    preparation.prepare_sample(
        spark, path, given.output, given.size, given.seed, layout
    )


def _compare(spark: SparkSession, given: Namespace) -> None:
    """Train logistic regression, SVM, and default and tuned random forests on accident CSV and compare test metrics."""
    (path, layout), weather_groups = _resolve_csv_source(
        spark, given
    ), _load_weather_groups(spark, given)
    modelling.compare_models(
        spark,
        path,
        weather_groups,
        given.output,
        layout,
        _build_param_grid(given),
        given.seed,
        given.keep_copies_together,
    )


def _prepare_and_compare(spark: SparkSession, given: Namespace) -> None:
    """Run prepare, then run compare on the resulting sample."""
    (path, layout), weather_groups = _resolve_csv_source(
        spark, given
    ), _load_weather_groups(spark, given)
    modelling.sample_and_compare(
        spark,
        path,
        weather_groups,
        given.output,
        given.size,
        layout,
        _build_param_grid(given),
        given.seed,
        given.keep_copies_together,
    )


def _build_model_input(spark: SparkSession, given: Namespace) -> None:
    """Build the model input table from the accident history."""
    ingest.build_model_input(
        _load_history(spark, given), _load_weather_groups(spark, given), given.output
    )


def _balance(spark: SparkSession, given: Namespace) -> None:
    """Write a balanced dataset of all mild accidents and severe accidents oversampled to the same count."""
    preparation.balance_history(_load_history(spark, given), given.output, given.seed)


def _split(spark: SparkSession, given: Namespace) -> None:
    """Split the accident history 80/20 into training and test sets, and balance only the training set."""
    preparation.split_and_balance(_load_history(spark, given), given.output, given.seed)


def _tune(spark: SparkSession, given: Namespace) -> None:
    """Tune random forest tree count and depth by cross-validation on the history, then test the best model."""
    modelling.tune_forest(
        _load_model_input(spark, given),
        given.output,
        _build_param_grid(given),
        given.seed,
    )


def _train(spark: SparkSession, given: Namespace) -> None:
    """Train the standard models on the full accident history and save them."""
    scoring.publish_models(
        _load_model_input(spark, given), given.output, given.kinds, given.seed
    )


def _deploy_initial_model(spark: SparkSession, given: Namespace) -> None:
    """Fit logistic regression on the history's training split and deploy it as the initial serving model."""
    promotion.deploy_initial_model(
        _load_model_input(spark, given), given.output, given.seed
    )


def _retrain(spark: SparkSession, given: Namespace) -> None:
    """Retrain the standard models and promote the best one if it beats the serving model on test ROC AUC."""
    promotion.retrain(_load_model_input(spark, given), given.output, given.seed)


def _calibrate(spark: SparkSession, given: Namespace) -> None:
    """Fit and save a calibration for each run and convert its logged scores to calibrated probabilities."""
    calibration.recalibrate(_table(spark, given, "score_log"), given.output)


def _apply_calibration(spark: SparkSession, given: Namespace) -> None:
    """Convert scores to probabilities using saved calibrations."""
    calibration.apply_calibration(
        _table(spark, given, "score_log"), given.calibrations, given.output
    )


def _score(spark: SparkSession, given: Namespace) -> None:
    """Score new reports with saved models."""
    model_names = (
        [modelling.TUNED_FOREST]
        if given.tuned
        else [promotion.SERVING] if given.serving else given.kinds
    )
    scoring.score_reports(
        _table(spark, given, "new_accidents"),
        _load_weather_groups(spark, given),
        given.models,
        given.output,
        model_names,
    )


def _merge(spark: SparkSession, given: Namespace) -> None:
    """Merge report inserts, updates and deletes into the stored accident history."""
    accidents = _table(spark, given, "accidents")
    updates = _table(spark, given, "accident_updates")
    revisions.merge_updates(accidents, updates, given.output)


def _refresh(spark: SparkSession, given: Namespace) -> None:
    """Apply report updates to the stored model input and write a change log."""
    accidents = _table(spark, given, "accidents")
    updates = _table(spark, given, "accident_updates")
    revisions.update_model_input(
        accidents, updates, _load_weather_groups(spark, given), given.output
    )


def _stream_csv(spark: SparkSession, given: Namespace) -> None:
    """Transform a stream of CSV files into model input."""
    lines = read_lines(spark, given.inbox, streaming=True)
    _run_streaming_job(
        intake.csv_model_input(lines, _load_weather_groups(spark, given), given.output),
        given,
    )


def _stream_scores(spark: SparkSession, given: Namespace) -> None:
    """Score a stream of new reports with the saved logistic regression model."""
    reports = _read_inbox(spark, given, "new_accidents")
    _run_streaming_job(
        intake.severity_scoring(
            reports, _load_weather_groups(spark, given), given.models, given.output
        ),
        given,
    )


def _stream_balance(spark: SparkSession, given: Namespace) -> None:
    """Maintain daily mild and severe class counts from a stream of accidents."""
    _run_streaming_job(
        monitors.daily_class_balance(
            _read_inbox(spark, given, "accidents"),
            _load_weather_groups(spark, given),
            given.output,
        ),
        given,
    )


def _stream_weather(spark: SparkSession, given: Namespace) -> None:
    """Monitor new reports for weather values missing from the weather group mapping."""
    _run_streaming_job(
        monitors.unmapped_weather(
            _read_inbox(spark, given, "new_accidents"),
            _load_weather_groups(spark, given),
            given.output,
        ),
        given,
    )


def _stream_revisions(spark: SparkSession, given: Namespace) -> None:
    """Maintain severity counts per state from a stream of report updates."""
    updates = _read_inbox(spark, given, "accident_updates")
    _run_streaming_job(
        revised_severity_counts(
            _table(spark, given, "accidents"), updates, given.output
        ),
        given,
    )


def _stream_metrics(spark: SparkSession, given: Namespace) -> None:
    """Maintain daily metrics per run from a stream of labelled scores."""
    scores = _read_inbox(spark, given, "score_log")
    _run_streaming_job(
        monitors.daily_model_metrics(
            scores, _table(spark, given, "score_runs"), given.output
        ),
        given,
    )


def _query(spark: SparkSession, given: Namespace) -> None:
    """Run a named query over a folder of tables."""
    result_df = discover_queries()[given.name](spark, given.data_dir)
    report(
        given.name,
        (
            publish_table(result_df, given.output, given.name)
            if given.output
            else result_df
        ),
        limit=MAX_DISPLAY_ROWS,
    )


_COMMANDS = {
    "load": (_load, "csv", "output", *_LAYOUT_ARGS),
    "load-mixed": (_load_mixed, "csv", "output"),
    "export": (_export, *_HISTORY_ARGS, "output"),
    "prepare": (_prepare, "csv", "output", "--size", "--seed", *_LAYOUT_ARGS),
    "compare": (_compare, "csv", "output", *_COMPARISON_ARGS),
    "prepare-and-compare": (
        _prepare_and_compare,
        "csv",
        "output",
        "--size",
        *_COMPARISON_ARGS,
    ),
    "model-input": (_build_model_input, *_HISTORY_ARGS, "output", "--weather-groups"),
    "balance": (_balance, *_HISTORY_ARGS, "output", "--seed"),
    "split": (_split, *_HISTORY_ARGS, "output", "--seed"),
    "tune": (_tune, *_HISTORY_ARGS, "output", *_TUNING_ARGS),
    "train": (
        _train,
        *_HISTORY_ARGS,
        "output",
        "--kinds",
        "--seed",
        "--weather-groups",
    ),
    "first-model": (
        _deploy_initial_model,
        *_HISTORY_ARGS,
        "output",
        "--seed",
        "--weather-groups",
    ),
    "retrain": (_retrain, *_HISTORY_ARGS, "output", "--seed", "--weather-groups"),
    "score": (
        _score,
        "new_accidents",
        "models",
        "output",
        "--kinds",
        "--tuned",
        "--serving",
        "--weather-groups",
    ),
    "calibrate": (_calibrate, "score_log", "output"),
    "correct-scores": (_apply_calibration, "score_log", "calibrations", "output"),
    "merge": (_merge, "accidents", "accident_updates", "output"),
    "refresh": (
        _refresh,
        "accidents",
        "accident_updates",
        "output",
        "--weather-groups",
    ),
    "stream-csv": (_stream_csv, "inbox", "output", "--weather-groups", "--every"),
    "stream-scores": (
        _stream_scores,
        "inbox",
        "models",
        "output",
        "--weather-groups",
        "--every",
    ),
    "stream-balance": (
        _stream_balance,
        "inbox",
        "output",
        "--weather-groups",
        "--every",
    ),
    "stream-weather": (
        _stream_weather,
        "inbox",
        "output",
        "--weather-groups",
        "--every",
    ),
    "stream-revisions": (_stream_revisions, "inbox", "accidents", "output", "--every"),
    "stream-metrics": (_stream_metrics, "inbox", "score_runs", "output", "--every"),
    "query": (_query, "name", "data_dir", "--output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the subcommand's handler as ``run``."""
    parser = ArgumentParser(
        "crashgauge", description="Road-accident severity analytics on Apache Spark."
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
    """Parse the arguments and run the selected command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    args.run(spark or build_session(f"crashgauge {args.command}"), args)
