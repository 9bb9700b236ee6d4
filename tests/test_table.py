"""Table commits are atomic, idempotent per batch, and preserve existing data files."""

from pathlib import Path

import pytest

from crankline import schemas
from crankline.sources.table import Table, publish
from crankline.sources.versions import Batch
from tests import fleet
from tests.comparing import assert_same_rows

KEY_TEXT_SCHEMA = schemas.record(key=schemas.BIGINT, text=schemas.STRING)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), KEY_TEXT_SCHEMA, key=("key",))


@pytest.fixture
def pairs(spark):
    return lambda *rows: fleet.make_dataframe(spark, rows, KEY_TEXT_SCHEMA)


def test_missing_table_reads_as_empty_dataframe_with_schema(table):
    assert not table.exists()
    assert table.read().schema == KEY_TEXT_SCHEMA and table.read().isEmpty()
    assert table.create().exists()


def test_delete_affects_only_previously_written_rows(table, pairs):
    table.append(pairs((1, "a"), (1, "a"), (2, "b"), (None, "keyless")))
    table.delete(pairs((1, ""), (None, ""), (9, "")))
    table.append(pairs((1, "again")))
    table.upsert(pairs((2, "B"), (3, "c")))
    table.change(remove=pairs((3, "")), add=pairs((3, "C")))
    expected = [(None, "keyless"), (1, "again"), (2, "B"), (3, "C")]
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.spark.read.parquet(*table.folders()), expected)


def test_reads_are_snapshot_isolated(table, pairs):
    table.append(pairs((1, "old")))
    snapshot_df = table.read()
    old_folders = table.folders()
    table.replace(pairs((2, "new")))
    assert_same_rows(snapshot_df, [(1, "old")])
    assert_same_rows(table.read(), [(2, "new")])
    assert table.superseded_folders() == old_folders


def test_batch_commits_are_idempotent_per_writer(table, pairs):
    for batch in (
        Batch("one", 0),
        Batch("one", 1),
        Batch("one", 1),
        Batch("two", 0),
        Batch("one", 0),
    ):
        table.append(pairs((batch.number, batch.writer)), batch)
    assert_same_rows(table.read(), [(0, "one"), (1, "one"), (0, "two")])
    assert_same_rows(table.written_since(Batch("one", 1)), [(1, "one"), (0, "two")])


def test_failed_write_leaves_table_unchanged(table, pairs, stops):
    table.append(pairs((1, "a")))
    stops.add(table.path)
    with pytest.raises(OSError):
        table.change(remove=pairs((1, "")), add=pairs((2, "lost")))
    table.append(pairs((3, "c")))
    assert_same_rows(table.read(), [(1, "a"), (3, "c")])


def test_extend_retries_on_commit_conflict(table, pairs):
    concurrent_writes = [pairs((1, "rival"))]

    def get_missing_rows(existing_df):
        if concurrent_writes:
            table.append(concurrent_writes.pop())
        return pairs((1, "mine"), (2, "mine")).join(existing_df, "key", "left_anti")

    assert_same_rows(table.extend(get_missing_rows), [(2, "mine")])
    assert_same_rows(table.read(), [(1, "rival"), (2, "mine")])


def test_external_files_are_read_but_never_modified(table, pairs, tmp_path):
    source_path = tmp_path / "source.parquet"
    fleet.write(source_path, [(1, "a"), (2, "b")], KEY_TEXT_SCHEMA)
    original_bytes = source_path.read_bytes()
    table.create(str(source_path)).delete(pairs((1, "")))
    table.create(str(source_path)).compact()
    assert_same_rows(table.read(), [(2, "b")])
    assert source_path.read_bytes() == original_bytes


def test_append_rejects_directory_with_unmanaged_files(table, pairs):
    fleet.write(f"{table.path}/old.parquet", [(1, "a")], KEY_TEXT_SCHEMA)
    with pytest.raises(FileExistsError):
        table.append(pairs((2, "b")))


def test_small_file_compaction_does_not_restore_deleted_rows(table, pairs):
    expected = {key: f"{key**7}" for key in range(20_000)}
    table.append(pairs(*expected.items()))
    (large_folder,) = table.folders()
    for key in range(4):
        table.upsert(pairs((key, "changed"), (-1, str(key))))
        table.delete(pairs((key + 1, "")))
        expected |= {key: "changed", -1: str(key)}
        del expected[key + 1]
    assert len(table.folders()) == 5, "no commit merges by itself"
    table.merge_recent()
    assert_same_rows(table.read(), expected.items())
    assert table.folders()[0] == large_folder and len(table.folders()) == 2


def test_partitioned_table_has_one_directory_per_partition_value(pairs, tmp_path):
    table = publish(
        pairs((1, "a"), (1, "b"), (2, "c")),
        str(tmp_path / "table"),
        partition_by=("key",),
    )
    assert_same_rows(table.read(), [(1, "a"), (1, "b"), (2, "c")])
    (folder,) = table.folders()
    assert sorted(
        path.name for path in Path(folder.removeprefix("file:")).glob("key=*")
    ) == ["key=1", "key=2"]


def test_change_feed_reports_inserts_and_deletes_but_ignores_compaction(table, pairs):
    table.append(pairs((1, "a"), (2, "b")))
    table.compact()
    table.upsert(pairs((2, "B"), (3, "c")))
    table.delete(pairs((3, "")))
    table.replace(pairs((4, "d")))
    assert_same_rows(table.changes(1, 2), [(1, "a", 1), (2, "b", 1)])
    assert_same_rows(table.changes(2, 4), [(2, "b", -1), (2, "B", 1)])
    assert_same_rows(table.changes(5, 5), [(1, "a", -1), (2, "B", -1), (4, "d", 1)])
