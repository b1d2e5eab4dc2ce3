"""Run the main jobs from a shell or through spark-submit."""

import argparse
import csv
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hingeline.operators.blocks import MIN_PARTITIONS
from hingeline.operators.networks import (
    EMBEDDING_LAYER,
    Network,
    dense_network,
    onnx_network,
)
from hingeline.plans.chain import run_pipeline
from hingeline.plans.experiments import run_experiment, run_sweep
from hingeline.plans.extraction import (
    export_line_store,
    run_extraction,
    update_features,
)
from hingeline.plans.features import ingest_features, read_ingested
from hingeline.plans.photos import classify_photos
from hingeline.plans.reports import run_report
from hingeline.runtime import build_session
from hingeline.schemas import (
    ALL,
    CONFIG_COLUMNS,
    DEFAULT_ITERATIONS,
    DEFAULT_THRESHOLD,
    FULL_WIDTH,
    NETWORK_UNITS_SCHEMA,
)
from hingeline.sources.feature_lines import DEFAULT_PATTERN, read_feature_files
from hingeline.sources.workspace import Workspace

OUTCOME_COLUMNS = (
    *CONFIG_COLUMNS,
    "model_source",
    "n_train",
    "n_test",
    "n_wrong",
    "error",
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one job, and print every row of its result, a partition at a time."""
    options = _build_parser().parse_args(arguments)
    result = options.job(spark or build_session(), options)
    writer = csv.writer(sys.stdout, delimiter=";", lineterminator="\n")
    writer.writerow(result.columns)
    writer.writerows(result.toLocalIterator())


def _load_network(spark: SparkSession, options) -> Network:
    if options.onnx:
        return onnx_network(spark, options.onnx, options.width, options.layer)
    units = spark.read.schema(NETWORK_UNITS_SCHEMA).parquet(options.units)
    return dense_network(units, options.layer or EMBEDDING_LAYER)


def _get_experiment_args(options) -> tuple:
    return (
        options.folder,
        options.class1,
        options.class2,
        options.threshold,
        options.iterations,
    )


def _extract(spark: SparkSession, options) -> DataFrame:
    photos = run_extraction(
        spark, options.images, _load_network(spark, options), options.folder
    )
    return photos.groupBy("status").count()


def _update(spark: SparkSession, options) -> DataFrame:
    existing = read_feature_files(spark, options.existing) if options.existing else None
    network = _load_network(spark, options)
    lines = update_features(spark, options.images, network, options.folder, existing)
    export_line_store(spark, options.folder)
    return lines.groupBy("action").count()


def _ingest(spark: SparkSession, options) -> DataFrame:
    features = Workspace(spark, options.folder).features
    lines = read_feature_files(spark, features.path, options.pattern)
    return (
        ingest_features(lines, options.folder, options.width)
        .groupBy("class_name")
        .count()
    )


def _get_sample_options(spark: SparkSession, options) -> dict:
    typed = read_ingested(spark, options.folder) if options.ingested else None
    return {"width": options.width, "files": typed, "pattern": options.pattern}


def _experiment(spark: SparkSession, options) -> DataFrame:
    settings = (*_get_experiment_args(options), options.min_partitions, options.force)
    return run_experiment(
        spark, *settings, **_get_sample_options(spark, options)
    ).select(*OUTCOME_COLUMNS)


def _sweep(spark: SparkSession, options) -> DataFrame:
    outcomes = run_sweep(
        spark, *_get_experiment_args(options), **_get_sample_options(spark, options)
    )
    return outcomes.select(*OUTCOME_COLUMNS).orderBy(*CONFIG_COLUMNS)


def _classify(spark: SparkSession, options) -> DataFrame:
    photos = (options.images, options.new)
    network = _load_network(spark, options)
    return classify_photos(
        spark, *photos, network, options.folder, retrain=options.force
    )


def _report(spark: SparkSession, options) -> DataFrame:
    return run_report(spark, options.results, options.folder).orderBy(*CONFIG_COLUMNS)


def _chain(spark: SparkSession, options) -> DataFrame:
    report = run_pipeline(
        spark,
        options.images,
        _load_network(spark, options),
        *_get_experiment_args(options)
    )
    return report.orderBy(*CONFIG_COLUMNS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hingeline", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job, summary: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=summary, description=summary
        )
        added.add_argument("folder", help="the project folder")
        added.set_defaults(job=job)
        return added

    extract = command(_extract, "turn photos into feature lines")
    update = command(
        _update, "embed only new and changed photos, keeping the other lines"
    )
    ingest = command(_ingest, "parse the feature lines once, into a table by class")
    experiment = command(_experiment, "train or load one model, and test it")
    sweep = command(_sweep, "run the experiment over a grid of settings")
    report = command(_report, "merge result files into one report")
    chain = command(_chain, "extract, sweep and report, skipping finished stages")
    classify = command(
        _classify, "learn every class from labelled photos, and name new ones"
    )

    for job in (extract, update, ingest, experiment, sweep, chain, classify):
        job.add_argument(
            "--width", type=int, default=FULL_WIDTH, help="values per feature vector"
        )
    for job in (extract, update, chain, classify):
        job.add_argument("--images", required=True, help="a folder or glob of photos")
        job.add_argument(
            "--layer", help="the layer or graph output that gives the features"
        )
        network = job.add_mutually_exclusive_group(required=True)
        network.add_argument("--onnx", help="a network as an ONNX file")
        network.add_argument(
            "--units", help="a dense network as a Parquet table of units"
        )
    for job, count in ((experiment, None), (sweep, "+"), (chain, "+")):
        job.add_argument("--class1", required=True, help="the class to recognise")
        job.add_argument(
            "--class2", nargs=count, default=ALL, help="its rival (default: all)"
        )
        for flag, default, meaning in (
            ("--threshold", DEFAULT_THRESHOLD, "samples up to this index train"),
            ("--iterations", DEFAULT_ITERATIONS, "the most training steps to take"),
        ):
            job.add_argument(flag, type=int, nargs=count, default=default, help=meaning)
    for job in (ingest, experiment, sweep):
        job.add_argument(
            "--pattern", default=DEFAULT_PATTERN, help="the names of feature files"
        )
    for job in (experiment, sweep):
        job.add_argument(
            "--ingested", action="store_true", help="read the table of `ingest`"
        )
    for job in (experiment, classify):
        job.add_argument(
            "--force", action="store_true", help="train despite a saved model"
        )
    experiment.add_argument("--min-partitions", type=int, default=MIN_PARTITIONS)
    update.add_argument(
        "--existing", help="a folder of <photo>.json files to start from"
    )
    classify.add_argument(
        "--new", required=True, help="a folder or glob of photos to name"
    )
    report.add_argument(
        "--results", help="the result files (default: the project's own)"
    )
    return parser
