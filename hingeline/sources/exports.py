"""Exports to plain directories of text files for use by external tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from hingeline.sources.files import HadoopPath


class VersionedExport:
    """An export directory containing only the files from the latest completed write.

    Each write is staged in a sibling `_versions/` directory and then renamed into place, so
    readers never see partial output. Superseded files are also archived in `_versions/`.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: str, schema: str, **options
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._format = file_format
        self._schema = schema
        self._options = options

    def read(self) -> DataFrame:
        """Read the current export."""
        return self.spark.read.load(
            self.path, self._format, self._schema, **self._options
        )

    def check_replaceable(self) -> None:
        """Raise if the directory contains non-export files, which a write would displace."""
        names = HadoopPath(self.spark, self.path).names()
        unexpected_files = [
            name for name in names if not name.startswith(("part-", "_SUCCESS"))
        ]
        if unexpected_files:
            raise FileExistsError(
                f"{self.path} holds other files, such as {unexpected_files[0]}"
            )

    def replace(self, df: DataFrame) -> None:
        """Replace the entire export with `df`."""
        self.check_replaceable()
        parent, _, name = self.path.rpartition("/")
        staging_path = f"{parent}/_versions/{name}-{uuid.uuid4().hex}"
        df.write.save(staging_path, self._format, **self._options)
        current_path = HadoopPath(self.spark, self.path)
        if current_path.exists():
            current_path.move_to(f"{staging_path}-superseded")
        HadoopPath(self.spark, staging_path).move_to(self.path)
