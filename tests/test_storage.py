"""Tests for versioned outputs, scratch space and cleanup. Jobs must delete only the data they created."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskflow.errors import MissingInputError, TooLargeError
from riskflow.runtime import (
    CHECKPOINT_SETTING,
    collect_bounded,
    materialize,
    new_scratch_dir,
    get_shared_dir,
    run_concurrently,
    create_small_dataframe,
    temporary_checkpoints,
)
from riskflow.sources.files import FileSystem
from riskflow.sources.tables import read_parquet
from riskflow.sources.versioned import (
    VersionedTable,
    WriteMode,
    replace_partitions,
    write_snapshot,
)
from riskflow.sources.workspace import Workspace
from tests.support import create_df, collect_sorted_tuples


def test_scratch_dirs_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_scratch_dir(spark, "x").startswith(checkpoint_dir)
    assert new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")
    assert materialize(spark.range(3)).count() == 3
    assert any(Path(checkpoint_dir).glob("*/rdd-*/part-*"))


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, 2), (3, 0.5)]])
def test_create_small_dataframe_applies_schema(spark, rows):
    df = create_small_dataframe(spark, rows, {"a": "int", "b": "double"})
    assert (df.dtypes, collect_sorted_tuples(df)) == (
        [("a", "int"), ("b", "double")],
        rows,
    )


@pytest.mark.parametrize("mode", [WriteMode.REPLACE, WriteMode.APPEND])
def test_read_ignores_uncommitted_version(spark, tmp_path, mode):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(2), mode=mode)
    spark.range(9).write.parquet(f"{tmp_path}/version=0000000001-crashed")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert collect_sorted_tuples(write_snapshot(spark.range(1), str(tmp_path))) == [
        (0,)
    ]


def test_read_raises_on_unpublished_table(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing has been published"):
        VersionedTable(spark, f"{tmp_path}/absent").read()


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    def write_partitions(*rows):
        return collect_sorted_tuples(
            replace_partitions(
                create_df(spark, "day int, text string", rows), str(tmp_path), "day"
            )
        )

    assert write_partitions() == []
    write_partitions((1, "old"), (2, "old"), (2, "older"), (None, "old"))
    assert write_partitions((2, "new"), (3, "new")) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
    assert write_partitions((None, "new"))[:2] == [(None, "new"), (1, "old")]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (WriteMode.REPLACE, [(2, "new")]),
        (WriteMode.REPLACE_PARTITIONS, [(1, "old"), (2, "new")]),
        (WriteMode.APPEND, [(1, "old"), (2, "new"), (2, "old")]),
    ],
)
def test_read_returns_full_table_regardless_of_write_mode(
    spark, tmp_path, mode, expected
):
    table = VersionedTable(spark, str(tmp_path))
    for rows in ([(1, "old"), (2, "old")], [(2, "new")]):
        table.write(
            create_df(spark, "day int, text string", rows),
            mode=mode,
            partition_by="day",
        )
    assert collect_sorted_tuples(read_parquet(spark, str(tmp_path))) == expected
    assert sum(
        spark.read.parquet(folder).count() for folder in table.current_folders()
    ) == len(expected)


def test_cleanup_deletes_only_versions_from_current_run(spark, tmp_path):
    path = f"{tmp_path}/with blank"
    VersionedTable(spark, path).write(spark.range(1))
    table = VersionedTable(spark, path)
    for _ in range(2):
        table.write(spark.range(1))
    table.keep_only([2])
    assert list(table.versions()) == [0, 2]


def test_workspace_and_temporary_checkpoints_clean_up_own_data_on_failure(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_df = materialize(spark.range(3))
    paths_before = set(shared_dir.glob("*")) | set(shared_dir.glob("*/rdd-*"))
    with pytest.raises(
        Exception, match="made to fail"
    ), temporary_checkpoints(), Workspace(spark, "test") as workspace:
        assert workspace.store(materialize(existing_df)).count() == 3
        workspace.release(existing_df)
        workspace.store(
            existing_df.selectExpr("string(raise_error('made to fail')) AS text")
        )
    assert (
        set(shared_dir.glob("*")) | set(shared_dir.glob("*/rdd-*")) == paths_before
        and existing_df.count() == 3
    )


def test_concurrent_steps_preserve_result_order_and_do_not_leak_checkpoints_on_failure(
    spark,
):
    def count_materialized_rows():
        return materialize(spark.range(3)).count()

    shared_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    with temporary_checkpoints():
        assert run_concurrently(spark, [count_materialized_rows, lambda: "quick"]) == [
            3,
            "quick",
        ]
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, [lambda: 1 / 0, count_materialized_rows])
        assert len(set(shared_dir.glob("*/rdd-*")) - checkpoints_before) == 2
    assert set(shared_dir.glob("*/rdd-*")) == checkpoints_before


def test_discard_does_not_delete_user_supplied_path(spark, tmp_path):
    FileSystem(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()
