from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from changelake.files import Folder, find_last_index
from changelake.scratch import materialize, scratch_scope, get_shared_folder
from changelake.settings import NEIGHBOURING_IDS
from changelake.sinks.tables import InterruptedRewriteError, Table
from changelake.sinks.versions import (
    BucketedTable,
    VersionedTable,
    find_expired_folders,
)
from tests.support import list_data_files, collect_rows, spark_settings


def ids(df):
    return sorted(row_id for (row_id,) in collect_rows(df.select("id")))


@pytest.fixture
def table(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "if(id < 2, 'low', 'high') as half")
    table = Table(spark, str(tmp_path / "a [table]"), df.schema, ("half",))
    table.replace(df)
    return table


@pytest.mark.parametrize("length", [0, 1, 2, 3, 8, 1000])
def test_finds_last_index_of_sequence(length):
    assert find_last_index(lambda index: index < length) == length - 1


def test_replace_rejects_non_table_folder(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")

    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(spark.range(1))

    assert (tmp_path / "thesis.txt").exists()


@pytest.mark.parametrize("foreign", ["thesis.txt", "a=b.txt", "half=low/thesis.txt"])
def test_single_non_table_file_among_many_blocks_replace(table, foreign):
    for file_name in (*(f"_note{n}" for n in range(100)), foreign):
        (Path(table.path) / file_name).write_text("precious")

    with pytest.raises(FileExistsError):
        table.replace(table.spark.range(1).selectExpr("id", "'low' as half"))

    assert (Path(table.path) / foreign).exists()


def test_failed_replace_preserves_existing_rows(table):
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            table.spark.range(9).selectExpr(
                "id", "if(id < 8, 'low', raise_error('bad row')) as half"
            )
        )

    assert ids(table.read()) == [0, 1, 2, 3]


def test_failed_validation_preserves_existing_rows_and_removes_staged_files(
    tmp_path, table
):
    def fail_validation(staged_df):
        raise ValueError(f"only {staged_df.count()} rows")

    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="only 1 rows"):
        table.rewrite(table.read().where("id = 0"), fail_validation)

    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("halves", "expected"), [(None, [0]), (["low"], [0, 2, 3]), (["low", "high"], [0])]
)
def test_interrupted_rewrite_exposes_no_partial_data_and_is_recoverable(
    table, monkeypatch, halves, expected
):
    original_overwrite = Table._overwrite

    def fail_during_overwrite(target_table, df):
        original_overwrite(target_table, df.limit(0))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "_overwrite", fail_during_overwrite)
        table.rewrite(
            table.read().where("id = 0"),
            folders=table.folders("half", halves) if halves else [""],
        )

    if halves:
        with pytest.raises(InterruptedRewriteError):
            table.read()
    else:
        assert ids(table.read()) == expected
    for write in (table.append, table.rewrite):
        with pytest.raises(InterruptedRewriteError):
            write(table.spark.sql("select 9L as id, 'low' as half"))
    table.recover()
    assert ids(table.read()) == expected


def test_failure_before_commit_leaves_table_unchanged_and_replaceable(table):
    def fail_before_commit():
        raise OSError("power cut")

    with pytest.raises(OSError, match="power cut"):
        table.replace(
            table.spark.sql("select 8L as id, 'low' as half"),
            before_commit=fail_before_commit,
        )
    table.recover()
    assert ids(table.read()) == [0, 1, 2, 3]

    assert ids(table.replace(table.spark.sql("select 9L as id, 'low' as half"))) == [9]


def test_rewrite_preserves_staged_file_count(table):
    table.rewrite(
        table.spark.range(40, numPartitions=40).selectExpr("id", "'low' as half")
    )

    assert len(list_data_files(table.path)) == 40


def test_versioned_write_replaces_only_given_partitions_and_preserves_history(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint", col("id") % 3)
    table.write(spark.range(6), 0)
    unchanged_files = table.read(parts=["2"]).inputFiles()

    table.write(spark.range(9, 10), 1, parts=["0", "1"])

    assert ids(table.read()) == [2, 5, 9]
    assert ids(table.read(0)) == [0, 1, 2, 3, 4, 5]
    assert table.read(parts=["2"]).inputFiles() == unchanged_files


def test_failed_version_is_invisible_and_committed_version_is_immutable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), 0)

    with pytest.raises(Exception, match="bad row"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('bad row')) as id"), 1
        )
    with pytest.raises(FileExistsError):
        table.write(spark.range(5), 0)

    assert (table.latest(), ids(table.read())) == (0, [0])


def test_expires_only_files_unreferenced_by_retained_versions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint", col("id") % 2, keep_versions=2
    )
    table.write(spark.range(2), 0)

    for version in (1, 2, 3):
        table.write(spark.range(2 * version, 2 * version + 1), version, parts=["0"])

    assert [ids(table.read(version)) for version in (2, 3)] == [[1, 4], [1, 6]]
    assert len(list_data_files(tmp_path)) == 3


def test_finds_expired_folders_from_previous_runs(spark, tmp_path):
    for version in range(6):
        VersionedTable(
            spark, str(tmp_path / "state/a"), "id bigint", keep_versions=2
        ).write(spark.range(1), version)
    for version in range(3):
        VersionedTable(spark, str(tmp_path / "kept whole"), "id bigint").write(
            spark.range(1), version
        )

    expired_folders = [
        Path(folder).relative_to(tmp_path)
        for folder in find_expired_folders(spark, str(tmp_path))
    ]

    assert [str(folder).partition("-")[0] for folder in expired_folders] == [
        f"state/a/v{version}" for version in range(4)
    ]


def test_reopened_table_keeps_original_bucketing(spark, tmp_path):
    with spark_settings(spark, {NEIGHBOURING_IDS: "10"}):
        BucketedTable(spark, str(tmp_path), "id bigint", "id").write(spark.range(50), 0)

    reopened_table = BucketedTable(spark, str(tmp_path), "id bigint", "id")

    assert ids(
        reopened_table.read(parts=reopened_table.parts_of(spark.range(25, 26)))
    ) == list(range(20, 30))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()

    assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_discard_ignores_externally_created_folders(spark, tmp_path):
    (tmp_path / "theirs").mkdir()

    Folder(spark, str(tmp_path)).discard("theirs")

    assert (tmp_path / "theirs").exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
