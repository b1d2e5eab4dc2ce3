"""Persistent storage for linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from hingeline.functions.names import model_name
from hingeline.runtime import create_local_df
from hingeline.schemas import CONFIG_COLUMNS, CONFIG_SCHEMA, LINEAR_MODEL_SCHEMA
from hingeline.sources.tables import AtomicTable

STORED_MODELS_SCHEMA = (
    f"model_name string, {CONFIG_SCHEMA}, width int, {LINEAR_MODEL_SCHEMA}, "
    "model_id bigint, n_train bigint, steps_run int"
)


class ModelStore:
    """A table of linear models keyed by config, vector width and optionally `data_set`.

    Model names are stored but ambiguous, so lookups use the four config fields instead. Imported
    models have a `model_id`; models trained by this project have `n_train` and `steps_run`.
    """

    def __init__(self, spark: SparkSession, path: str, by_data_set: bool = False):
        self.table = AtomicTable(spark, path)
        self._key = [*CONFIG_COLUMNS, "width"]
        schema = STORED_MODELS_SCHEMA
        if by_data_set:
            self._key = ["data_set", *self._key]
            schema = f"data_set string, {schema}"
        self._empty = create_local_df(spark, [], schema)

    def read(self, width: int | None = None) -> DataFrame:
        """Return a snapshot of the models, optionally filtered by width.

        Deduplicates by key, since concurrent experiments may have added the same model.
        """
        n_commits = len(self.table.live_commits())
        models_df = self.table.read() if n_commits else self._empty
        if n_commits > 1:
            models_df = models_df.dropDuplicates(self._key)
        return models_df if width is None else models_df.where(col("width") == width)

    def add(self, models_df: DataFrame) -> None:
        """Insert models whose key is not yet stored. Existing models are never replaced."""
        new_df = self._conformed(models_df)
        if self.table.exists():
            new_df = new_df.join(self.read(), self._key, "anti").select(new_df.columns)
            if new_df.isEmpty():
                return
        self.table.append(new_df)

    def overwrite(self, models_df: DataFrame, retired: DataFrame | None = None) -> None:
        """Upsert the models and delete those in `retired` in a single atomic write."""
        new_df = self._conformed(models_df)
        delete_keys_df = new_df if retired is None else new_df.unionByName(retired)
        self.table.replace(
            new_df.unionByName(self.read().join(delete_keys_df, self._key, "anti"))
        )

    def _conformed(self, models_df: DataFrame) -> DataFrame:
        named_df = models_df.withColumns(
            {"model_name": model_name(), "width": array_size("weights")}
        )
        return named_df.unionByName(self._empty, allowMissingColumns=True).select(
            self._empty.columns
        )
