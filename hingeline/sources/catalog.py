"""Catalog of input tables, each a Parquet file or directory with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from hingeline import schemas

TABLES = {
    "embeddings": schemas.EMBEDDINGS_SCHEMA,
    "experiment_requests": schemas.EXPERIMENT_REQUESTS_SCHEMA,
    "feature_files": schemas.FEATURE_FILES_SCHEMA,
    "feature_vectors": schemas.FEATURE_VECTORS_SCHEMA,
    "image_files": schemas.IMAGE_FILES_SCHEMA,
    "image_frames": schemas.IMAGE_FRAMES_SCHEMA,
    "model_files": schemas.MODEL_FILES_SCHEMA,
    "network_units": schemas.NETWORK_UNITS_SCHEMA,
    "result_files": schemas.RESULT_FILES_SCHEMA,
    "run_history": schemas.RUN_HISTORY_SCHEMA,
    "run_marks": schemas.RUN_MARKS_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )
