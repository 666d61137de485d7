from pathlib import Path

import pytest

from chartfold.sinks import store as store_module
from chartfold.sinks.store import ConcurrentUpdateError, Store
from tests.support import to_multiset, get_physical_plan


@pytest.fixture
def store(spark, target) -> Store:
    return Store(spark, target)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id INT, text STRING"
    ).coalesce(1)


def test_publish_overwrites_dataset_with_snapshot_isolation(store, rows):
    store.publish({"notes": rows((1, "old"), (2, "old"))})
    old_snapshot = store.snapshot()
    store.publish({"notes": rows((3, "new"))})
    assert to_multiset(store.read("notes")) == {(3, "new"): 1}
    assert (
        old_snapshot.read("notes").count()
        == store.snapshot(1).read("notes").count()
        == 2
    )


def test_failed_update_commits_no_writes(store, rows):
    store.publish({"a": rows((1, "old")), "b": rows((1, "old"))})
    failing_df = rows((2, "new")).selectExpr(
        "id", "string(raise_error('disk full')) AS text"
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish({"a": rows((2, "new")), "b": failing_df})
    assert (
        to_multiset(store.read("a")) == to_multiset(store.read("b")) == {(1, "old"): 1}
    )
    assert store.latest_version() == 1


def test_concurrent_update_rejects_later_commit(store, rows):
    with pytest.raises(ConcurrentUpdateError), store.update() as stale_update:
        stale_update.replace("notes", rows((1, "slower")))
        store.publish({"notes": rows((1, "faster"))})
    assert to_multiset(store.read("notes")) == {(1, "faster"): 1}


def test_upserts_replace_delete_and_reinsert_keys(cluster, store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    store.publish(
        {"notes": rows((1, "a"), (1, "a"), (2, "b"), (None, "c"), (4, "d"), (4, "d"))}
    )
    unchanged = {(4, "d"): 2}
    steps = [
        (
            rows((1, "x"), (3, "y")),
            rows((2, "")),
            {(1, "x"): 1, (3, "y"): 1, (None, "c"): 1},
        ),
        (rows((None, "n"), (None, "n")), rows((3, "")), {(1, "x"): 1, (None, "n"): 2}),
        (rows((3, "back")), rows((None, "")), {(1, "x"): 1, (3, "back"): 1}),
    ]
    for upserts_df, deletes_df, expected in steps:
        with store.update() as update:
            update.upsert("notes", upserts_df, ["id"], deletes_df)
        assert to_multiset(store.read("notes")) == expected | unchanged
        assert ("Broadcast" in get_physical_plan(store.read("notes"))) == (
            update.version == 2
        )
    assert len(store.snapshot().datasets["notes"].patches) == 1
    assert store.snapshot().folder("notes") == store.snapshot(1).folder("notes")

    with store.update() as update:
        update.compact("notes")
    assert to_multiset(store.read("notes")) == expected | unchanged
    assert "Join" not in get_physical_plan(store.read("notes"))


def test_small_upserts_do_not_rewrite_large_patch(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 3)
    with store.update() as update:
        update.replace("notes", rows((0, "a")))
        update.upsert("notes", rows(*((n, "large") for n in range(100))), ["id"])
        (large_patch,) = update.datasets["notes"].patches
        for n in range(6):
            update.upsert("notes", rows((n, "small")), ["id"])
    assert large_patch in store.snapshot().datasets["notes"].patches
    assert to_multiset(store.read("notes").select("text")) == {
        ("small",): 6,
        ("large",): 94,
    }


def test_fetch_handles_patches_and_null_keys_before_and_after_compaction(store, rows):
    ids_df = rows((None, ""), (1, ""), (1, ""), (2, ""), (3, ""), (99, "")).selectExpr(
        "bigint(id)"
    )
    with store.update() as update:
        update.replace(
            "notes", rows((None, "a"), *((n, "a") for n in range(50))), bucket_by="id"
        )
        update.upsert(
            "notes", rows((1, "b"), (4, "b")), ["id"], removed=rows((1, ""), (2, ""))
        )
        for _ in range(2):
            assert to_multiset(update.fetch("notes", ids_df, "id")) == {
                (None, "a"): 1,
                (1, "b"): 1,
                (3, "a"): 1,
            }
            assert update.fetch("notes", ids_df.limit(0), "id").collect() == []
            update.compact("notes")


def test_upsert_rejects_schema_or_key_mismatch(store, rows):
    with store.update() as update:
        update.upsert("notes", rows((1, "a")), ["id"])
        update.upsert("notes", rows((1, "b")), ["id"])
        with pytest.raises(ValueError, match="keyed by id"):
            update.upsert("notes", rows((1, "c")), ["text"])
        with pytest.raises(ValueError, match="struct<id:int>"):
            update.upsert("notes", rows((1, "c")).drop("text"), ["id"])


def test_unused_folders_are_listed_but_not_deleted(store, rows):
    first, second, _ = (
        store.publish({"notes": rows((n, "a"))}).folder("notes") for n in range(3)
    )
    with store.update() as pending_update:
        pending_update.replace("notes", rows((9, "a")))
        assert store.unused_folders() == [first, second]
        assert store.unused_folders(keep_versions=2) == [first]
    assert Path(first).exists()


def test_cleanup_removes_only_folders_written_by_current_run(store, rows):
    current = store.publish({"withdrawn": rows((1, "a"))}).folder("withdrawn")
    previous, backup = (
        Path(store.root, "withdrawn", name) for name in (f"1-{'0' * 32}", "backup")
    )
    previous.mkdir()
    backup.mkdir()
    with store.update() as update:
        update.withdraw("withdrawn")
    assert store.unused_folders() == [str(previous), current]
    assert store.remove_own_unused_folders() == [str(previous)]
    assert previous.exists() and backup.exists() and not Path(current).exists()


def test_latest_version_is_found_in_long_history(store):
    for version in range(20):
        assert store.latest_version() == version
        with store.update() as update:
            update.batches["notes"] = version


def test_reading_unpublished_dataset_raises_key_error(store):
    with pytest.raises(KeyError, match="no dataset notes"):
        store.read("notes")
