"""Tests for versioned table storage and related file I/O."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from costmill.frames import project
from costmill.sources.documents import read_documents
from costmill.sources.files import write_text_files
from costmill.sources.scratch import shared_root
from costmill.sources.store import Layout, StoredTable
from costmill.sources.warehouse import BUCKETS_KEY, Warehouse
from tests.rows import table, collect_tuples


def make_key_value_df(spark, *rows):
    return table(spark, "key string, value int", rows)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "t"))
    stored_table.overwrite(make_key_value_df(spark, ("a", 1)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        stored_table.overwrite(
            project(
                spark.range(100),
                key="string(id)",
                value="if(id = 99, raise_error('stop'), 1)",
            )
        )
    assert collect_tuples(stored_table.read()) == [("a", 1)]


def test_overwrite_replaces_and_clears_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path / "t"), Layout("key"))
    snapshot_df = stored_table.publish(
        make_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3))
    )
    stored_table.overwrite(make_key_value_df(spark, ("a", 9)), partitions=["a", "b"])
    assert collect_tuples(stored_table.read()) == [("a", 9), ("c", 3)]
    assert collect_tuples(stored_table.read(["b"])) == []
    assert collect_tuples(snapshot_df) == [("a", 1), ("b", 2), ("c", 3)]
    assert stored_table.superseded() == []
    stored_table.overwrite(make_key_value_df(spark))
    assert (
        collect_tuples(stored_table.read()) == []
        and len(stored_table.superseded()) == stored_table.latest().version
    )


def test_latest_returns_highest_commit_version(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    (tmp_path / "commits").mkdir()
    for version in range(1, 20):
        assert stored_table.latest().version == version - 1
        (tmp_path / "commits" / f"{version:010d}.json").write_text(
            f'{{"version": {version}}}'
        )


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("costmill.sources.store.MAX_ADDITIONS", 2)
    stored_table = StoredTable(spark, str(tmp_path / "t"))
    for key in "abca":
        stored_table.append_new(make_key_value_df(spark, (key, 1)), ["key"])
        assert len(stored_table.latest().folders) <= 2
    assert collect_tuples(stored_table.read(), "key") == [("a",), ("b",), ("c",)]


def test_replace_updates_and_deletes_keys_in_affected_partitions_only(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "t"), Layout(bucket="ascii(key) % 2")
    )
    stored_table.overwrite(
        make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1), ("e", 1))
    )
    even_bucket_dir, _ = stored_table.latest().folders
    stored_table.replace(
        make_key_value_df(spark, ("a", 0), ("c", 0)).select("key"),
        make_key_value_df(spark, ("a", 2)),
    )
    assert collect_tuples(stored_table.read()) == [("a", 2), ("b", 1), ("e", 1)]
    assert (
        len(stored_table.latest().folders) == 2
        and even_bucket_dir in stored_table.latest().folders
    )


def test_warehouse_preserves_initial_bucket_count(spark, tmp_path, configure):
    layouts = []
    for num_buckets in (3, 5):
        configure({BUCKETS_KEY: num_buckets})
        layouts.append(Warehouse(spark, str(tmp_path)).table("cost_postings").layout)
    assert layouts[0] == layouts[1] and layouts[0].bucket.endswith(", 3)")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_write_text_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_text_files(
            table(spark, "path string, text string", [("../escaped", "x")]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "escaped").exists()


def test_write_text_files_does_not_overwrite_different_content(spark, tmp_path):
    def write_draft(text: str) -> None:
        write_text_files(
            table(spark, "path string, text string", [("draft.md", text)]),
            str(tmp_path),
        )

    write_draft("edited")
    write_draft("edited")
    with pytest.raises((PySparkException, Py4JJavaError), match="FileExistsError"):
        write_draft("new draft")
    assert (tmp_path / "draft.md").read_text() == "edited"


def test_read_documents_includes_nested_empty_and_hidden_files(spark, tmp_path):
    (tmp_path / "east").mkdir()
    for name, content in {
        "2026-09.md": b"a\r\nb",
        "east/2026-09.md": b"",
        "east/.note": b"\xff",
    }.items():
        (tmp_path / name).write_bytes(content)
    documents_df = read_documents(spark, str(tmp_path))
    assert collect_tuples(documents_df, "path", "name_ok", "text") == [
        ("2026-09.md", True, "a\r\nb"),
        ("east/.note", False, "\ufffd"),
        ("east/2026-09.md", True, ""),
    ]
