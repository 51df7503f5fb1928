"""Readers for Parquet input tables. In a data directory, each is a file or directory named ``<table>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riskflow.errors import MissingInputError
from riskflow.schemas import Schema, to_ddl
from riskflow.sources.files import FileSystem
from riskflow.sources.versioned import VersionedTable


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory; later filters and projections are pushed down to the scan."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet files, or the current snapshot if the path is a versioned table."""
    if not FileSystem(spark, path).exists(path):
        raise MissingInputError(f"no table at {path}")
    table = VersionedTable(spark, path)
    return table.read() if table.versions() else spark.read.parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read a single Parquet file, or the files arriving in a directory, as a stream."""
    if FileSystem(spark, path).is_file(path):
        # The streaming file source only accepts directories and globs.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, "{" + file_name + "}")
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
