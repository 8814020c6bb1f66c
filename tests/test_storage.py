"""Tests that the library writes to the expected paths and deletes only its own scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_rows
from unbasket import storage
from unbasket.operators.lookups import local_frame


def test_overwritten_output_is_archived_and_hidden_from_readers(spark, tmp_path):
    folder = tmp_path / "batch_no=1"
    storage.store(spark.range(5), str(folder))
    (folder / "_notes.txt").write_text("by hand")
    storage.store(spark.range(2), str(folder))
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert storage.list_subfolders(spark, str(tmp_path)) == [folder.name]
    (archived,) = (tmp_path / storage.ARCHIVE_FOLDER).iterdir()
    assert (
        spark.read.parquet(str(archived)).count() == 5
        and (archived / "_notes.txt").read_text() == "by hand"
    )


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_failure(spark):
    with pytest.raises(KeyError), storage.scratch_folder(spark) as folder:
        spark.range(1).write.parquet(folder)
        raise KeyError
    assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(folder).parent.exists() and not Path(folder).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_table_names_encode_to_safe_and_unique_folder_names(spark):
    tables = [
        "plain_1",
        "Plain_1",
        "",
        "..",
        "a/b",
        "_hidden",
        "x[1]*",
        "5%",
        "~41",
        "µm",
    ]
    folders = [storage.encode_table_name(name) for name in tables]
    assert [storage.decode_table_name(folder) for folder in folders] == tables
    assert all(
        folder.isascii() and folder[0] not in "._" and not set(folder) & set("/[*%")
        for folder in folders
    )
    sql_names = collect_rows(
        local_frame(spark, zip(tables), "name string").selectExpr(
            storage.partition_name_sql("name")
        )
    )
    assert sql_names == [(storage.partition_name(name),) for name in tables]
