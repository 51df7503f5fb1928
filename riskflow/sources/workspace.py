"""Job-scoped intermediate tables that survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskflow.runtime import get_shared_dir
from riskflow.sources.files import FileSystem

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Temporary Parquet tables in the shared directory. Exiting the context deletes those this instance wrote."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._prefix = f"{get_shared_dir(spark).rstrip('/')}/{name}"
        self._files = FileSystem(spark, self._prefix)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for df in list(self._folders):
            self.release(df)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame and read it back, truncating its lineage and freeing its shuffle files."""
        path = self._files.new_folder(self._prefix)
        try:
            with _shuffle_cleanup_enabled(self._spark):
                df.write.mode("append").parquet(path)
        except BaseException:
            self._files.discard(path)
            raise
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._folders[stored_df] = path
        return stored_df

    def release(self, df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``store``. No-op for any other DataFrame."""
        if df in self._folders:
            self._files.discard(self._folders.pop(df))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
