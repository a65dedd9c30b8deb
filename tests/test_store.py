"""Tests for the table store and the shared workspace directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyard import InputError, files, workspace
from tallyard.operators.small import create_local_table
from tallyard.sinks.store import Store, Table
from tests.comparing import get_physical_plan, collect_sorted_rows

LOG = Table("log")
LAST_WRITE_WINS = Table("last_written", key=("id",))
VERSIONED = Table("versioned", key=("id",), version=("version",))


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "store"))


@pytest.fixture
def records(spark):
    return lambda *rows: create_local_table(
        spark, rows, "id int, version int, is_deleted boolean"
    )


def test_changes_become_visible_atomically_on_commit(reopen, records):
    store = reopen()
    store.upsert(LOG, records((1, 1, False)))
    store.upsert(VERSIONED, records((1, 1, False)))
    assert collect_sorted_rows(store.read(VERSIONED)) == [(1, 1)]
    with pytest.raises(InputError, match="no table named log"):
        reopen().read(LOG)
    store.commit("first")
    assert (
        reopen().has(LOG) and reopen().has(VERSIONED) and reopen().has_applied("first")
    )


def test_stale_version_does_not_revert_update_or_delete(reopen, records):
    store = reopen()
    store.upsert(VERSIONED, records((1, 5, False), (2, 5, True), (3, 5, True)))
    store.compact(VERSIONED)
    store.upsert(VERSIONED, records((1, 4, True), (2, 4, False), (3, 6, False)))
    assert collect_sorted_rows(store.read(VERSIONED)) == [(1, 5), (3, 6)]


def test_compacted_table_is_read_without_shuffle(reopen, records):
    store = reopen()
    with store.transaction():
        store.upsert(VERSIONED, records((1, 1, False), (1, 2, False), (2, 1, True)))
        store.compact(VERSIONED)
    assert collect_sorted_rows(reopen().read(VERSIONED)) == [(1, 2)]
    assert "Exchange" not in get_physical_plan(reopen().read(VERSIONED))


def test_unversioned_table_uses_last_write_wins(reopen, records):
    store = reopen()
    for version in (9, 3, 5):
        store.upsert(LAST_WRITE_WINS, records((1, version, False), (version, 0, False)))
        if version == 9:
            store.commit()
    assert collect_sorted_rows(store.read(LAST_WRITE_WINS)) == [
        (1, 5),
        (3, 0),
        (5, 0),
        (9, 0),
    ]


def test_read_filters_by_key(spark, reopen, records):
    store = reopen()
    store.upsert(
        VERSIONED, records((1, 1, False), (2, 1, False), (2, 2, False), (3, 1, True))
    )
    keys = create_local_table(spark, [(2,), (2,), (3,), (4,)], "id int")
    assert collect_sorted_rows(store.read(VERSIONED, keys)) == [(2, 2)]


def test_dataframe_keeps_its_snapshot_after_later_commits(reopen, records):
    store = reopen()
    snapshot_df = store.replace(LOG, records((1, 1, False)))
    store.commit()
    store.replace(LOG, snapshot_df.withColumn("version", F.col("version") + 1))
    store.commit()
    assert collect_sorted_rows(snapshot_df, "version") == [(1,)]
    assert collect_sorted_rows(reopen().read(LOG), "version") == [(2,)]


def test_compacting_small_parts_preserves_sums(spark, reopen, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.store.PARTS_PER_FOLD", 3)
    counts_table = Table("counted", key=("id",), version=("version",), summed=("seen",))
    for version in range(7):
        store = reopen()
        store.upsert(
            counts_table,
            create_local_table(
                spark, [(1, version, 1)], "id int, version int, seen bigint"
            ),
        )
        store.commit()
    assert reopen().revision == 7
    assert collect_sorted_rows(reopen().read(counts_table)) == [(1, 6, 7)]
    assert reopen().versions(counts_table).count() <= 3


def test_large_parts_are_compacted(reopen, records, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.store.SMALL_PART_BYTES", 0)
    store = reopen()
    for version in range(50):
        store.upsert(
            VERSIONED,
            records(*((key, version, False) for key in range(10))).coalesce(1),
        )
    assert collect_sorted_rows(store.read(VERSIONED)) == [
        (key, 49) for key in range(10)
    ]
    assert store.versions(VERSIONED).count() <= 40


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_lookups_prune_files_and_small_upserts_do_not_rewrite_base(
    spark, reopen, monkeypatch, key_type
):
    monkeypatch.setattr("tallyard.sinks.store.RANGE_BYTES", 10_000)

    def make_records(start, stop, version):
        ids = spark.range(start, stop, numPartitions=1)
        return ids.selectExpr(f"CAST(id AS {key_type}) AS id", f"{version} AS version")

    store = reopen()
    store.upsert(VERSIONED, make_records(0, 20_000, version=0))
    store.compact(VERSIONED)
    base_files = set(store.versions(VERSIONED).inputFiles())
    for version in range(1, 7):
        store.upsert(VERSIONED, make_records(19_999, 20_001, version))
    assert len(base_files) > 5 and base_files < set(
        store.versions(VERSIONED).inputFiles()
    )
    result = store.read(VERSIONED, make_records(19_999, 20_000, 0).select("id"))
    assert (
        collect_sorted_rows(result, "version") == [(6,)]
        and len(base_files & set(result.inputFiles())) == 1
    )
    full_df = store.read(VERSIONED)
    assert collect_sorted_rows(full_df.groupBy("version").count()) == [
        (0, 19_999),
        (6, 2),
    ]
    assert "LeftAnti, BuildRight" in get_physical_plan(full_df)


def count_rows_per_write_task(df) -> list[int]:
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1).alias("task")
    return [count for _, count in df.select(task_id).groupBy("task").count().collect()]


def test_compaction_limits_each_task_to_about_one_range(spark, reopen, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.store.RANGE_ROWS", 1_000)
    store = reopen()
    store.upsert(VERSIONED, spark.range(12_000).withColumn("version", F.lit(0)))
    store.upsert(VERSIONED, spark.range(0, 12_000, 100).withColumn("version", F.lit(1)))
    store.compact(VERSIONED)
    assert max(count_rows_per_write_task(store.versions(VERSIONED))) < 1_500
    assert collect_sorted_rows(store.read(VERSIONED)) == [
        (n, int(n % 100 == 0)) for n in range(12_000)
    ]
    assert collect_sorted_rows(store.read(VERSIONED, spark.range(7_000, 7_002))) == [
        (7_000, 1),
        (7_001, 0),
    ]


def test_compaction_splits_hot_leading_key_across_tasks(spark, reopen, monkeypatch):
    monkeypatch.setattr("tallyard.sinks.store.RANGE_ROWS", 1_000)
    store = reopen()
    members = Table("members", key=("thread", "id"))
    store.upsert(
        members,
        spark.range(12_000).selectExpr("IF(id % 2 = 0, 500, id) AS thread", "id"),
    )
    store.compact(members)
    rows_per_task = count_rows_per_write_task(store.versions(members))
    assert sum(rows_per_task) == 12_000 and max(rows_per_task) < 1_600
    result = store.read(
        members, create_local_table(spark, [(500,), (501,)], "thread bigint")
    )
    assert collect_sorted_rows(result) == [
        *((500, n) for n in range(0, 12_000, 2)),
        (501, 501),
    ]


def test_applied_batch_ids_persist_until_store_reset(reopen):
    store = reopen()
    for batch_id in ["a/b", None, *map(str, range(30)), "0"]:
        store.commit(batch_id)
    assert all(map(reopen().has_applied, ["a/b", "0", "29"])) and not store.has_applied(
        "30"
    )
    store.start_over()
    assert reopen().has_applied("a/b")
    store.commit()
    assert not any(map(reopen().has_applied, ["a/b", "0", "29"]))


def test_route_creates_empty_target_tables(reopen, records):
    store, empty_table = reopen(), Table("other")
    store.route(
        records((1, 2, False)), F.lit(LOG.name), {LOG: ["version"], empty_table: ["id"]}
    )
    assert collect_sorted_rows(store.read(LOG)) == [(2,)]
    assert (
        store.read(empty_table).columns == ["id"] and store.read(empty_table).isEmpty()
    )


def test_only_superseded_folders_are_unused(reopen, records):
    store = reopen()
    superseded = store.replace(LOG, records((1, 1, False)))
    store.replace(LOG, records((2, 1, False)))
    store.route(records((3, 1, False)), F.lit(LOG.name), {LOG: superseded.columns})
    [folder] = store.unused_folders()
    assert all(folder in path for path in superseded.inputFiles())


def test_upsert_rejects_schema_mismatch(reopen, records):
    store = reopen()
    store.upsert(LOG, records((1, 1, False)))
    with pytest.raises(InputError, match="columns of table log"):
        store.upsert(LOG, records((1, 1, False)).drop("version"))


def test_second_concurrent_writer_fails_to_commit(reopen):
    first, second = reopen(), reopen()
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_list_names_excludes_temporary_files(spark, tmp_path):
    Path(tmp_path, "_draft-1").write_text("half")
    files.write_text_atomic(spark, f"{tmp_path}/note", "caf\u00e9")
    assert files.list_names(spark, str(tmp_path)) == ["note"]
    assert files.read_text(spark, f"{tmp_path}/note") == "caf\u00e9"


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert shared_dir.startswith(
        spark.conf.get(workspace.SHARED_FOLDER_SETTING, shared_dir)
    )
    assert materialized_df.inputFiles() and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
