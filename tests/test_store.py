"""Tests for atomic multi-table commits in the store."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgerfold.jobs.increments import next_free_id
from ledgerfold.session import run_in_parallel
from ledgerfold.sources import files
from ledgerfold.sources import store as stores
from ledgerfold.sources.inputs import Inputs
from ledgerfold.sources.scratch import IterationCheckpointer, materialize, shared_folder
from tests.support import collect_tuples


def test_interrupted_publish_preserves_previous_release(spark, store):
    with store.publish() as draft:
        draft.replace("state", spark.range(2))
        draft.append("log", spark.range(2))
    with pytest.raises(InterruptedError), store.publish() as draft:
        draft.replace("state", spark.range(5))
        draft.append("log", spark.range(2, 5))
        raise InterruptedError
    assert (
        collect_tuples(store.read("state"))
        == collect_tuples(store.read("log"))
        == [(0,), (1,)]
    )


def test_reads_are_snapshot_isolated(spark, store):
    with store.publish() as draft:
        draft.replace("state", spark.range(2))
    snapshot_df = store.read("state")
    with store.publish() as draft:
        draft.replace("state", draft.read("state").selectExpr("id + 10 AS id"))
    assert (collect_tuples(snapshot_df), collect_tuples(store.read("state"))) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_only_superseded_folders_are_listed_as_unused(spark, store):
    with store.publish() as draft:
        draft.replace("state", spark.range(1))
        draft.append("log", spark.range(1))
    superseded_paths = store.current().paths("state")
    with store.publish() as draft:
        draft.replace("state", spark.range(2))
        draft.upsert("log", spark.range(2), ["id"])
        assert store.current().unused_folders() == []
    assert store.current().unused_folders() == superseded_paths


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.publish() as slow_draft:
        with store.publish() as fast_draft:
            fast_draft.replace("state", spark.range(1))
        slow_draft.replace("state", spark.range(9))
    assert store.read("state").count() == 1


def test_upsert_compacts_when_max_patches_is_exceeded(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PATCHES", 2)
    expected, patch_counts = {}, []
    for changes in [
        {1: "a", 2: "b", 3: None},
        {2: None, 4: "d"},
        {2: "again", 4: None},
        {1: "z"},
        {5: "e"},
    ]:
        rows = [(key, value, value is None) for key, value in changes.items()]
        with store.publish() as draft:
            draft.upsert(
                "state",
                spark.createDataFrame(
                    rows, f"key int, value string, {stores.DELETED_COL} boolean"
                ),
                ["key"],
            )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_tuples(store.read("state")) == sorted(expected.items())
        patch_counts.append(len(store.current().tables["state"]["patches"]))
    assert patch_counts == [0, 1, 2, 0, 1]


def test_small_upserts_do_not_rewrite_large_table_or_patch(spark, store):
    with store.publish() as draft:
        for size in (10_000, 500):
            draft.upsert(
                "state", spark.range(size).selectExpr("id", f"{size}L AS value"), ["id"]
            )
    before = store.current().tables["state"]
    for i in range(20):
        with store.publish() as draft:
            update_df = spark.range(i, i + 1).selectExpr(
                "id % 10 AS id", "id AS value", "id = 12 AS _deleted"
            )
            draft.upsert("state", update_df, ["id"])
    after = store.current().tables["state"]
    assert (after["parts"], after["patches"][0]) == (
        before["parts"],
        before["patches"][0],
    )
    assert len(after["patches"]) <= stores.MAX_PATCHES
    assert collect_tuples(store.read("state").where("id IN (1, 2, 3, 10, 500)")) == [
        (1, 11),
        (3, 13),
        (10, 500),
        (500, 10_000),
    ]


def test_upsert_rejects_duplicate_keys_in_patch(spark, store):
    with pytest.raises(ValueError, match="several rows"), store.publish() as draft:
        draft.upsert("state", spark.range(3), ["id"])
        draft.upsert("state", spark.range(1).union(spark.range(2)), ["id"])


def test_latest_release_lookup_uses_few_exists_calls(spark, store, monkeypatch):
    for _ in range(100):
        with store.publish():
            pass
    calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert store.current().number == 100 and len(calls) <= 3
    assert stores.Store(spark, store.folder).current().number == 100 and len(calls) < 30


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "PARTS_PER_MERGE", 2)
    part_counts = []
    for i in range(6):
        with store.publish() as draft:
            appended_df = draft.append("log", spark.range(i, i + 1))
        assert collect_tuples(appended_df) == [(i,)]
        part_counts.append(len(store.current().paths("log")))
    assert part_counts == [1, 2, 2, 3, 2, 3]
    assert collect_tuples(store.read("log")) == [(i,) for i in range(6)]


def test_rejects_mismatched_schema_or_job_settings(spark, store):
    with store.publish() as draft:
        draft.expect(rules="procedure")
        draft.append("log", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"), store.publish() as draft:
        draft.append("log", spark.range(1).selectExpr("string(id) AS id"))
    with pytest.raises(
        ValueError, match="is kept with rules='procedure'"
    ), store.publish() as draft:
        draft.expect(rules="trigger")


def test_next_free_id_never_reuses_seen_ids(spark, store):
    next_ids = []
    for existing_df in [
        spark.range(0),
        spark.range(-5, -2),
        spark.range(8),
        spark.range(3),
    ]:
        with store.publish() as draft:
            next_ids.append(next_free_id(draft, "id", existing_df))
    assert next_ids == [1, -2, 8, 8]


def test_strict_inputs_reject_missing_column(spark, tmp_path):
    spark.range(1).toDF("car_id").write.parquet(f"{tmp_path}/cars.parquet")
    with pytest.raises(ValueError, match="car_type"):
        Inputs(spark, str(tmp_path), strict=True).cars.count()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_publish_cleans_up_its_intermediate_tables(spark, store):
    outer_df = materialize(spark.range(3))
    with store.publish() as draft:
        inner_dfs = run_in_parallel(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        draft.replace("state", inner_dfs[0])
    assert not any(
        Path(urlparse(path).path).exists()
        for df in inner_dfs
        for path in df.inputFiles()
    )
    assert outer_df.count() == store.read("state").count() == 3


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    assert checkpointer.advance(first_df.union(first_df)).count() == 6
    assert not any(Path(urlparse(path).path).exists() for path in first_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
