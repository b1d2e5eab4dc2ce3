"""Queries on feature lines and typed feature tables."""

from pyspark.sql import DataFrame, SparkSession

from hingeline.operators.samples import (
    count_splits,
    describe_classes,
    filter_valid_samples,
)
from hingeline.plans.features import (
    export_lines,
    ingest_features,
    init_feature_store,
    write_train_test_split,
    upsert_features,
)
from hingeline.queries.inputs import CLASS1, CLASS2, WIDTH, read_configs
from hingeline.runtime import new_scratch_path
from hingeline.schemas import CONFIG_COLUMNS
from hingeline.sources.catalog import read_table
from hingeline.sources.feature_lines import filter_malformed_lines, parse_feature_lines


def feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feature files into a typed table partitioned by class, and read it back."""
    files = read_table(spark, data_dir, "feature_files")
    ingested = ingest_features(files, new_scratch_path(spark, "ingest"), WIDTH)
    return ingested.select(
        "file_id", "file_path", "class_name", "sample_index", "features"
    )


def feature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed feature files with their rejection reasons."""
    parsed = parse_feature_lines(read_table(spark, data_dir, "feature_files"), WIDTH)
    return filter_malformed_lines(parsed).select(
        "file_id", "file_path", "reason", "n_fields"
    )


def feature_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed samples as feature lines and parse them back."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    lines = export_lines(vectors, new_scratch_path(spark, "export"), WIDTH)
    return lines.select("class_name", "sample_index", "features")


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feature files into the feature store and return the merge action per image."""
    store_dir = new_scratch_path(spark, "store")
    init_feature_store(read_table(spark, data_dir, "feature_vectors"), store_dir, WIDTH)
    return upsert_features(
        read_table(spark, data_dir, "feature_files"), store_dir, WIDTH
    ).select(
        "image_path",
        "action",
        "class_name",
        "sample_index",
        "extracted_at",
        "feature_sum",
    )


def class_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample counts, index range and default train/test split sizes per class."""
    return describe_classes(read_table(spark, data_dir, "feature_vectors"), WIDTH)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train/test samples per label and requested config, to detect empty splits early."""
    samples = filter_valid_samples(
        read_table(spark, data_dir, "feature_vectors"), WIDTH
    )
    return count_splits(samples, read_configs(spark, data_dir).select(*CONFIG_COLUMNS))


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled train/test split for `CLASS1` and `CLASS2`, and read it back."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    splits = write_train_test_split(
        vectors, new_scratch_path(spark, "split"), WIDTH, CLASS1, CLASS2
    )
    return splits.select("sample_id", "split_name", "label", "features")
