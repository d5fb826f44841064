"""Command-line interface: ``python -m patronage <job> ...``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patronage.models.contest import Settings
from patronage.models.data import Split
from patronage.models.importance import compute_feature_importance
from patronage.operators.calibration import compute_calibration
from patronage.operators.cohorts import compute_cohort_retention
from patronage.operators.differences import compute_paired_differences
from patronage.operators.evaluation import with_predictions
from patronage.operators.features import (
    EXPLORATORY_FEATURES,
    MODEL_FEATURES,
    FeatureSpec,
)
from patronage.plans import (
    customer_report,
    experiments,
    feed,
    preparation,
    purchase_report,
    results,
    scoring,
)
from patronage.session import build_session
from patronage.sources import schemas
from patronage.sources.exports import read_purchase_csv
from patronage.sources.scratch import own_scratch
from patronage.sources.storage import publish
from patronage.sources.tables import read_path, stream_path
from patronage.streaming import customers, exports, sales
from patronage.streaming import feed as feed_stream
from patronage.streaming import scoring as scoring_stream

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame]
Options = Callable[[argparse.ArgumentParser], None]


def _table_options(*names: str) -> Options:
    def add_arguments(parser: argparse.ArgumentParser) -> None:
        for name in names:
            parser.add_argument(
                f"--{name}", required=True, metavar="PATH", help="a Parquet table"
            )

    return add_arguments


def _log_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--purchases", required=True, metavar="PATH", help="the purchase log"
    )
    format_group = parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--csv",
        action="store_true",
        help="the path is a trusted CSV export rather than Parquet",
    )
    format_group.add_argument(
        "--merged",
        action="store_true",
        help="the path is the output folder of merge-feed",
    )
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="with --csv: quoted fields may hold line breaks",
    )


def _read_purchase_log(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.csv:
        return read_purchase_csv(spark, args.purchases, args.multi_line)
    if args.merged:
        return feed.read_merged_log(spark, args.purchases)
    # Ingested exports use line_id as the transaction ID, and loaded archives use row_no.
    return read_path(spark, args.purchases).withColumnsRenamed(
        {"line_id": "txn_id", "row_no": "txn_id"}
    )


def _export_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--files", metavar="PATH", help="CSV files")
    source_group.add_argument(
        "--lines", metavar="PATH", help="a Parquet table of export lines"
    )


def _archive_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files",
        required=True,
        metavar="FOLDER",
        help="CSV files, whose records may span lines",
    )


def _density_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--binned-densities",
        action="store_true",
        help="cheaper curves, within 1%% of their peak",
    )


def _feature_options(parser: argparse.ArgumentParser) -> None:
    levels_help = "the levels that get a share column; give none to use all that occur"
    parser.add_argument(
        "--exploratory",
        action="store_true",
        help="start from the analyst's variant of the table",
    )
    parser.add_argument(
        "--age-cuts",
        type=int,
        nargs="+",
        metavar="AGE",
        help="the edges of the age classes",
    )
    parser.add_argument("--categories", nargs="*", metavar="LEVEL", help=levels_help)
    parser.add_argument(
        "--payment-methods", nargs="*", metavar="LEVEL", help=levels_help
    )


def _build_feature_spec(args: Arguments) -> FeatureSpec:
    spec = EXPLORATORY_FEATURES if args.exploratory else MODEL_FEATURES
    if args.age_cuts:
        spec = replace(spec, ages=replace(spec.ages, cuts=tuple(args.age_cuts)))
    overrides = {"categories": args.categories, "payment_methods": args.payment_methods}
    return replace(
        spec,
        **{
            name: tuple(levels) or None
            for name, levels in overrides.items()
            if levels is not None
        },
    )


def _tuning_options(defaults: Settings) -> Options:
    def add_arguments(parser: argparse.ArgumentParser) -> None:
        for name, default in asdict(defaults).items():
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if isinstance(default, bool)
                else {"type": int}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
                **kwargs,
            )

    return add_arguments


def _build_settings(args: Arguments) -> Settings:
    return Settings(**{name: getattr(args, name) for name in asdict(Settings())})


def _number_option(name: str, default: float) -> Options:
    def add_arguments(parser: argparse.ArgumentParser) -> None:
        parser.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help="default: %(default)s",
        )

    return add_arguments


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, metavar="FOLDER", help="where Parquet files arrive"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default, catch up and stop",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the most files in one micro-batch",
    )


def _run_stream(
    spark: SparkSession,
    args: Arguments,
    schema: StructType,
    start_query: Callable[..., StreamingQuery],
) -> None:
    start_query(
        stream_path(spark, args.source, schema, args.files_per_batch),
        args.output,
        args.every,
    ).awaitTermination()


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV exports into a typed table and quarantine invalid lines."""
    if args.files:
        return preparation.ingest_files(spark, args.files, args.output)
    return preparation.ingest_exports(read_path(spark, args.lines), args.output)


def load_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a directory of standard CSV files into one purchase log, numbering rows in file order."""
    return preparation.load_archive(spark, args.files, args.output)


def clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the cleaned purchase log."""
    return preparation.publish_clean_purchases(
        _read_purchase_log(spark, args), args.output
    )


def features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish one row of features per customer."""
    return preparation.publish_features(
        _read_purchase_log(spark, args), args.output, _build_feature_spec(args)
    )


def value_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish month-end snapshots of each customer's lifetime value and recency."""
    return preparation.publish_value_history(
        _read_purchase_log(spark, args), args.output
    )


def backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank customers as of the start of the test period and compare with their actual spend during it."""
    return preparation.backtest_lifetime_values(
        _read_purchase_log(spark, args), args.output, args.test_months
    )


def cohorts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish monthly customer retention, with cohorts defined by month of first purchase."""
    return publish(
        compute_cohort_retention(_read_purchase_log(spark, args)), args.output
    )


def profile_purchases(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write an exploratory profile of the purchase log."""
    return purchase_report.profile_purchases(
        _read_purchase_log(spark, args), args.output
    )


def profile_customers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a profile of the customer base."""
    return customer_report.profile_customers(
        _read_purchase_log(spark, args), args.output, not args.binned_densities
    )


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare eight churn models on the given training and test sets."""
    train_df = read_path(spark, args.train)
    test_df = read_path(spark, args.test)
    return experiments.compare_models(
        train_df, test_df, args.output, _build_settings(args)
    )


def holdout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare six churn models on a random holdout set of customers from the purchase log."""
    return experiments.holdout_study(
        _read_purchase_log(spark, args),
        args.output,
        _build_settings(args),
        args.test_share,
        _build_feature_spec(args),
    )


def cross_validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare eight churn models using nested cross-validation."""
    return experiments.cross_validate(
        _read_purchase_log(spark, args),
        args.output,
        _build_settings(args),
        args.folds,
        _build_feature_spec(args),
    )


def evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build result tables and a model ranking from saved model outputs."""
    return results.evaluate_outputs(read_path(spark, args.model_outputs), args.output)


def differences(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare saved model outputs pairwise on the same customers, with standard errors."""
    outputs_df = read_path(spark, args.model_outputs)
    predictions_df = (
        outputs_df
        if "prediction" in outputs_df.columns
        else with_predictions(outputs_df)
    )
    return publish(compute_paired_differences(predictions_df), args.output)


def calibrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish predicted versus observed churn for saved model scores."""
    return publish(
        compute_calibration(read_path(spark, args.model_outputs), args.bins),
        args.output,
    )


def importance(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure the drop in churn model performance without each feature group."""
    return publish(
        compute_feature_importance(
            Split.of(read_path(spark, args.train), read_path(spark, args.test))
        ),
        args.output,
    )


def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a churn model and score the customers in the purchase log."""
    return scoring.train_and_score(
        read_path(spark, args.train),
        _read_purchase_log(spark, args),
        args.output,
        _build_feature_spec(args),
    )


def drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure per-feature drift between the training set and the customers in the purchase log."""
    return publish(
        scoring.compute_input_drift(
            read_path(spark, args.train),
            _read_purchase_log(spark, args),
            _build_feature_spec(args),
        ),
        args.output,
    )


def merge_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert feed deliveries into the stored purchase table."""
    return feed.merge_feed(
        _read_purchase_log(spark, args), read_path(spark, args.feed), args.output
    )


def refresh_values(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the stored customer lifetime values from feed deliveries."""
    return feed.refresh_lifetime_values(
        _read_purchase_log(spark, args), read_path(spark, args.feed), args.output
    )


def stream_exports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest export lines as they arrive."""
    _run_stream(spark, args, schemas.EXPORT_LINES, exports.start_ingest)
    return exports.read_load_report(spark, args.output)


def stream_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update monthly sales totals as purchases arrive."""
    # Use few shuffle partitions: each gets its own state store, and the state is only one row per month.
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    _run_stream(spark, args, schemas.PURCHASES, sales.start_monthly_sales)
    return sales.read_monthly_totals(spark, args.output)


def stream_customers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update per-customer totals as purchases arrive."""
    _run_stream(spark, args, schemas.PURCHASES, customers.start_customer_rollup)
    return customers.read_current_customers(spark, args.output)


def stream_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate and store feed messages, and report data quality per delivery."""
    _run_stream(spark, args, schemas.PURCHASE_FEED, feed_stream.start_feed)
    return feed_stream.read_delivery_quality(spark, args.output)


def stream_scores(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score customers as they arrive."""
    scoring_stream.train_if_missing(read_path(spark, args.train), args.output)
    _run_stream(spark, args, schemas.CUSTOMERS, scoring_stream.start_scoring)
    return scoring_stream.read_running_metrics(spark, args.output)


JOBS: dict[Job, list[Options]] = {
    ingest: [_export_options],
    load_archive: [_archive_options],
    clean: [_log_options],
    features: [_log_options, _feature_options],
    value_history: [_log_options],
    backtest: [_log_options, _number_option("test-months", preparation.TEST_MONTHS)],
    cohorts: [_log_options],
    profile_purchases: [_log_options],
    profile_customers: [_log_options, _density_options],
    compare: [_table_options("train", "test"), _tuning_options(experiments.COMPARISON)],
    holdout: [
        _log_options,
        _number_option("test-share", 0.2),
        _feature_options,
        _tuning_options(experiments.HOLDOUT),
    ],
    cross_validate: [
        _log_options,
        _number_option("folds", 3),
        _feature_options,
        _tuning_options(Settings()),
    ],
    evaluate: [_table_options("model-outputs")],
    differences: [_table_options("model-outputs")],
    calibrate: [_table_options("model-outputs"), _number_option("bins", 10)],
    importance: [_table_options("train", "test")],
    score: [_table_options("train"), _log_options, _feature_options],
    drift: [_table_options("train"), _log_options, _feature_options],
    merge_feed: [_log_options, _table_options("feed")],
    refresh_values: [_log_options, _table_options("feed")],
    stream_exports: [_stream_options],
    stream_sales: [_stream_options],
    stream_customers: [_stream_options],
    stream_feed: [_stream_options],
    stream_scores: [_table_options("train"), _stream_options],
}


def parse(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments. Run the selected job by calling ``args.job(spark, args)`` on the result."""
    parser = argparse.ArgumentParser(
        "patronage", description="Customer analytics and churn modelling on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_arguments in options:
            add_arguments(subparser)
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="where the job keeps its tables",
        )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows of its result, and clean up its scratch tables."""
    args, spark = parse(argv), build_session()
    with own_scratch(spark):
        args.job(spark, args).show()
