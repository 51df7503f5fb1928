"""Spark session setup and helpers for scratch storage, checkpointing, caching, concurrency and bounded collects."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from statistics import median_low

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from riskflow.errors import MissingInputError, TooLargeError
from riskflow.schemas import Schema, to_ddl

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_checkpoints: ContextVar[list[DataFrame]] = ContextVar(
    "temporary checkpoints"
)


def build_session(app_name: str) -> SparkSession:
    """Build a session for a command-line job; master, memory and shuffle partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, even while executors are still being added."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of all executors, in bytes."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    sizes = [memory_status.apply(index)._1() for index in range(memory_status.size())]
    # All executors are the same size. The driver is also listed, but only caches data when it is the sole entry.
    return median_low(sizes) * max(1, len(sizes) - 1)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then uses a temporary directory that is deleted at exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise MissingInputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskflow-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _temporary_checkpoints.get([]).append(checkpointed_df)
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist the DataFrame for the duration of the block. If it was already cached, it stays cached."""
    if rows.is_cached:
        yield
        return
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete only the checkpoints that ``materialize`` created inside the block."""
    checkpointed_dfs: list[DataFrame] = []
    token = _temporary_checkpoints.set(checkpointed_dfs)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for df in checkpointed_dfs:
            jvm_rdd = df._jdf.logicalPlan().rdd()
            checkpoint_data = getattr(
                df.sparkSession._jvm, "org.apache.spark.rdd.ReliableRDDCheckpointData"
            )
            checkpoint_data.cleanCheckpoint(jvm_rdd.context(), jvm_rdd.id())


def run_concurrently(
    spark: SparkSession,
    steps: Sequence[Callable[[], object]],
    max_workers: int | None = None,
) -> list:
    """Run independent steps in a thread pool and return their results. A failure is raised after all steps finish.

    The steps inherit the caller's job group and ``temporary_checkpoints`` scope.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows; raise ``TooLargeError`` above ``max_rows`` rather than truncate or exhaust driver memory."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that reading it does not start Python workers."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
