"""End-to-end pipeline: image feature extraction, parameter sweep, result files and report."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from hingeline.operators.configs import to_distinct_list
from hingeline.operators.images import network_signature
from hingeline.operators.networks import Network
from hingeline.plans.experiments import record_runs, run_sweep
from hingeline.plans.extraction import run_extraction
from hingeline.plans.reports import run_report
from hingeline.schemas import ALL, DEFAULT_ITERATIONS, DEFAULT_THRESHOLD
from hingeline.sources.files import HadoopPath
from hingeline.sources.images import read_image_files
from hingeline.sources.workspace import Workspace


def run_pipeline(
    spark: SparkSession,
    images: str | DataFrame,
    network: Network,
    folder: str,
    class1: str,
    class2: str | Iterable[str] = ALL,
    thresholds: int | Iterable[int] = DEFAULT_THRESHOLD,
    iterations: int | Iterable[int] = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Run the extraction, sweep and report stages in `folder` and return the report.

    Each stage is recorded with its settings, so a rerun skips work already completed with the same
    settings. A new parameter grid is swept and added to the report. Different images or a different
    network raise `ValueError`, since their runs would be indistinguishable from earlier ones.
    """
    workspace = Workspace(spark, folder)
    extraction_markers = HadoopPath(spark, workspace.path("_extracted_from"))
    input_hash = _hash_settings(
        _fingerprint_images(spark, images), network_signature(spark, network)
    )
    if not extraction_markers.names():
        run_extraction(spark, images, network, folder)
        extraction_markers.publish(input_hash, "")
    elif input_hash not in extraction_markers.names():
        raise ValueError(
            f"{folder} holds runs on other photos or another network; use a new one"
        )

    grid = [sorted(to_distinct_list(axis)) for axis in (class2, thresholds, iterations)]
    sweep_label = f"sweep_{_hash_settings(class1, grid)}"
    if not workspace.runs.has(sweep_label):
        record_runs(
            workspace,
            run_sweep(spark, folder, class1, *grid, width=network.width),
            sweep_label,
        )
    return run_report(spark, workspace.results, folder)


def _fingerprint_images(spark: SparkSession, images: str | DataFrame) -> tuple:
    """Fingerprint images by path and modification time, or by all columns without `modified_at`."""
    images_df = (
        images if isinstance(images, DataFrame) else read_image_files(spark, images)
    )
    hash_columns = (
        ["image_path", "modified_at"]
        if "modified_at" in images_df.columns
        else images_df.columns
    )
    return tuple(images_df.agg(count("*"), bit_xor(xxhash64(*hash_columns))).first())


def _hash_settings(*settings) -> str:
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
