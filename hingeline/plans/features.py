"""Jobs that convert features between text lines and typed tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from hingeline.functions.names import class_folder, to_image_path
from hingeline.functions.vectors import is_valid_vector, vector_sum, to_double_vector
from hingeline.operators.merging import get_latest_per_key, upsert_latest
from hingeline.operators.samples import (
    label_and_split,
    filter_labelled_rows,
    filter_valid_samples,
)
from hingeline.runtime import cached, spread
from hingeline.schemas import ALL, DEFAULT_THRESHOLD
from hingeline.sources.feature_lines import (
    DEFAULT_PATTERN,
    format_feature_line,
    filter_malformed_lines,
    parse_feature_lines,
    parse_lines_for_classes,
    read_feature_files,
    filter_valid_lines,
    clear_valid_line_text,
)
from hingeline.sources.tables import KeyedTable
from hingeline.sources.workspace import Workspace

# Keep the latest vector per image. Break ties by preferring delivered rows, then later arrivals.
STORE_ORDER = ("extracted_at", "delivered", "arrival_id")


class MalformedLineError(ValueError):
    """Raised in strict mode when a feature line cannot be parsed."""


@contextmanager
def loaded_samples(
    workspace: Workspace,
    files: DataFrame | None,
    width: int,
    classes: Sequence[str] = (ALL,),
    min_partitions: int = 1,
    pattern: str = DEFAULT_PATTERN,
) -> Iterator[DataFrame]:
    """Yield the samples of `classes`, or of every class if `All` is included, to a `with` block.

    `files` is a feature file listing or an ingested table, from which only these classes are read.
    If it is None, the workspace's feature files whose names match `pattern` are used.
    """
    if files is None:
        files = read_feature_files(workspace.spark, workspace.features.path, pattern)
    if "features" in files.columns:
        samples_context = nullcontext(_filter_by_classes(files, classes))
    else:
        samples_context = parsed_samples(
            workspace, files, width, classes, min_partitions
        )
    with samples_context as samples:
        yield samples.select("class_name", "sample_index", "features")


@contextmanager
def parsed_samples(
    workspace: Workspace,
    files: DataFrame,
    width: int,
    classes: Sequence[str] = (ALL,),
    min_partitions: int = 1,
) -> Iterator[DataFrame]:
    """Yield the valid lines of `classes`, parsed once and cached until the `with` block exits.

    Malformed lines of any class are quarantined when the block completes.
    """
    lines = spread(files, min_partitions)
    if ALL in classes:
        parsed = parse_feature_lines(lines, width)
    else:
        parsed = parse_lines_for_classes(lines, width, classes)
    with cached(clear_valid_line_text(parsed)) as cached_lines:
        yield filter_valid_lines(cached_lines)
        workspace.quarantine("feature_lines").replace(
            filter_malformed_lines(cached_lines)
        )


def ingest_features(
    files: DataFrame, folder: str, width: int, strict: bool = False
) -> DataFrame:
    """Parse lines once into `<folder>/typed_features`, partitioned by class, and return the table.

    Malformed lines are quarantined; in strict mode the first one fails the job before anything
    is written. A rerun overwrites the table. Rebalancing writes one file for a small class and
    splits a large class across many tasks.
    """
    workspace = Workspace(files.sparkSession, folder)
    table = workspace.table("typed_features", partition_by="class_folder")
    with cached(
        clear_valid_line_text(parse_feature_lines(spread(files), width))
    ) as parsed:
        if strict and (malformed_line := filter_malformed_lines(parsed).first()):
            raise MalformedLineError(
                f"{malformed_line.file_path}: {malformed_line.reason}"
            )
        typed_features = filter_valid_lines(parsed).withColumn(
            "class_folder", class_folder("class_name")
        )
        workspace.quarantine("feature_lines").replace(filter_malformed_lines(parsed))
        table.replace(typed_features.hint("rebalance", "class_folder"))
    return table.read()


def read_ingested(
    spark: SparkSession, folder: str, classes: Sequence[str] = (ALL,)
) -> DataFrame:
    """Read the ingested samples of `classes`. Partition pruning skips other classes' files."""
    table = Workspace(spark, folder).table(
        "typed_features", partition_by="class_folder"
    )
    return _filter_by_classes(table.read(), classes)


def _filter_by_classes(samples: DataFrame, classes: Sequence[str]) -> DataFrame:
    if ALL in classes:
        return filter_labelled_rows(samples)
    if "class_folder" in samples.columns:
        samples = samples.where(
            col("class_folder").isin([class_folder(lit(c)) for c in classes])
        )
    return filter_labelled_rows(samples).where(col("class_name").isin(*classes))


def export_lines(vectors: DataFrame, folder: str, width: int) -> DataFrame:
    """Write typed vectors as lines to `<folder>/features`, and return the re-parsed lines.

    Rows that cannot round-trip through the line format are quarantined with the reason.
    """
    spark = vectors.sparkSession
    workspace = Workspace(spark, folder)
    reason = (
        when(isnull("class_name") | isnull("sample_index"), "unlabelled")
        .when(~is_valid_vector("features", width), "bad_vector")
        .when(col("class_name").rlike("[,\n\r]"), "bad_class")
    )
    rejected = vectors.withColumn("reason", reason).where(reason.isNotNull())
    workspace.quarantine("feature_vectors").replace(rejected)
    workspace.features.replace(
        spread(vectors.where(reason.isNull())).select(format_feature_line())
    )
    exported_files = read_feature_files(spark, workspace.features.path)
    return filter_valid_lines(parse_feature_lines(exported_files, width))


def write_train_test_split(
    vectors: DataFrame,
    folder: str,
    width: int,
    class1: str,
    class2: str = ALL,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write the labelled training and test sets as the two partitions of `<folder>/split`."""
    table = Workspace(vectors.sparkSession, folder).table(
        "split", partition_by="split_name"
    )
    labelled = filter_valid_samples(
        label_and_split(vectors, class1, class2, threshold), width
    )
    table.replace(labelled.withColumn("features", to_double_vector("features")))
    return table.read()


def feature_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the `<folder>/feature_store` table, which holds the latest vector per image."""
    table = Workspace(spark, folder).table("feature_store")
    return KeyedTable(
        table, lambda df: get_latest_per_key(df, ["image_path"], STORE_ORDER)
    )


def init_feature_store(vectors: DataFrame, folder: str, width: int) -> None:
    """Load a vector table's valid samples into the feature store, unless already initialized."""
    rows = filter_valid_samples(vectors, width).withColumnRenamed(
        "sample_id", "arrival_id"
    )
    feature_store(vectors.sparkSession, folder).upsert(
        _to_store_rows(rows, False), "initial"
    )


def upsert_features(files: DataFrame, folder: str, width: int) -> DataFrame:
    """Upsert incoming lines into the feature store, and quarantine the malformed ones.

    Only the incoming vectors are written, and no vectors are shuffled. Returns each image in the
    store with its `action` and with `feature_sum` in place of its vector.
    """
    spark = files.sparkSession
    store = feature_store(spark, folder)
    with cached(
        clear_valid_line_text(parse_feature_lines(spread(files), width))
    ) as parsed:
        lines = filter_valid_lines(parsed).withColumn(
            "image_path", to_image_path("file_path")
        )
        renamed = lines.withColumnsRenamed(
            {"written_at": "extracted_at", "file_id": "arrival_id"}
        )
        incoming_rows = _to_store_rows(renamed, True)
        existing_rows = (
            store.table.read()
            if store.table.exists()
            else incoming_rows.where(lit(False))
        )
        quarantine = Workspace(spark, folder).quarantine("feature_store")
        quarantine.append_missing(
            filter_malformed_lines(parsed), ("file_id", "file_path", "written_at")
        )
        store.upsert(incoming_rows)
    written_rows = store.table.last_written()
    return upsert_latest(
        summed(existing_rows), summed(written_rows), ["image_path"], STORE_ORDER
    )


def summed(rows: DataFrame) -> DataFrame:
    """Replace the `features` column with its checksum, `feature_sum`."""
    return rows.withColumn("feature_sum", vector_sum("features")).drop("features")


def _to_store_rows(rows: DataFrame, is_delivered: bool) -> DataFrame:
    return rows.withColumn("delivered", lit(is_delivered)).select(
        "image_path",
        "class_name",
        "sample_index",
        *STORE_ORDER,
        to_double_vector("features"),
    )
