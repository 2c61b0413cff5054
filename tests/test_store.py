"""Test the store's atomic commits, upserts, compaction and cleanup safeguards."""

import random
import shutil
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from larderwatch.execution import create_small_dataframe
from larderwatch.schemas import INT, TEXT, schema
from larderwatch.sources import partitions
from larderwatch.sources.store import (
    Append,
    ConcurrentCommitError,
    TableNotFoundError,
    Overwrite,
    Store,
    Upsert,
)
from tests.support.compare import assert_same_rows

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(
        spark, [dict(key=key, value=value) for key, value in rows], KEY_VALUE_SCHEMA
    ).coalesce(1)


def collect_sorted_rows(snapshot, table_name="t"):
    return sorted(map(tuple, snapshot.read(table_name).collect()))


def test_writes_are_invisible_until_committed(store, pairs):
    uncommitted = store.snapshot().write(
        Append("t", pairs(("a", 1))), Append("u", pairs(("b", 2)))
    )
    assert collect_sorted_rows(uncommitted) == [("a", 1)]
    assert store.snapshot().tables == {}

    uncommitted.commit("both")

    assert (
        collect_sorted_rows(store.snapshot()),
        collect_sorted_rows(store.snapshot(), "u"),
    ) == ([("a", 1)], [("b", 2)])


def test_older_snapshot_remains_readable(store, pairs):
    first = store.snapshot().write(Overwrite("t", pairs(("a", 1)))).commit("first")
    first.write(Overwrite("t", pairs(("b", 2)))).commit("second")

    assert collect_sorted_rows(store.snapshot(first.version)) == [("a", 1)]
    assert collect_sorted_rows(store.snapshot()) == [("b", 2)]


def test_second_concurrent_commit_is_rejected(store, pairs):
    base = store.snapshot()
    base.write(Append("t", pairs(("a", 1)))).commit("winner")

    with pytest.raises(ConcurrentCommitError):
        base.write(Append("t", pairs(("b", 2)))).commit("loser")

    assert collect_sorted_rows(store.snapshot()) == [("a", 1)]
    assert len(store.unused_folders()) == 1


def test_upsert_replaces_or_deletes_all_rows_for_key(store, pairs):
    base = store.snapshot().write(
        Append("t", pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    )

    after = base.write(
        Upsert(
            "t", pairs(("a", 9), ("a", 9)), ["key"], replacing=pairs(("a", 0), ("b", 0))
        )
    )

    assert collect_sorted_rows(after) == [("a", 9), ("a", 9), ("c", 4)]
    assert after.count("t") == 3


def test_upsert_tracks_row_count_and_separates_retained_from_new_rows(store, pairs):
    base = store.snapshot().write(
        Append("t", pairs(("a", 1), ("a", 2), ("c", 3)), partition_by="key")
    )

    after = base.write(Upsert("t", pairs(("a", 9)), ["key"]))

    assert after.tables["t"].row_count == 2
    assert (after.last_kept("t").collect(), after.last_written("t").collect()) == (
        [("c", 3)],
        [("a", 9)],
    )


def test_conflicting_writes_to_same_table_are_rejected(store, pairs):
    with pytest.raises(ValueError, match="same table"):
        store.snapshot().write(Append("t", pairs()), Append("t", pairs()))


def test_only_replaced_partitions_are_reported_unused(store, pairs):
    base = store.snapshot().write(
        Append("t", pairs(("a", 1), ("b", 2)), partition_by="key")
    )

    base.write(Upsert("t", pairs(("a", 9)), ["key"])).commit("change")

    assert [
        Path(folder).name for folder in store.unused_folders() if "=" in folder
    ] == ["part=a"]
    assert base.folders().isdisjoint(store.unused_folders())


def test_glob_characters_in_location_are_treated_literally(spark, pairs, tmp_path):
    store = Store(spark, str(tmp_path / "st[1] {a,b}*"))
    for value in (1, 2):
        store.snapshot().write(
            Upsert("t", pairs(("a", value)), ["key"], partition_by="key")
        ).commit("fill")

    assert collect_sorted_rows(store.snapshot()) == [("a", 2)]
    assert store.history().count() == 2


def test_snapshot_resolves_latest_version(store):
    for version in range(1, 20):
        assert store.snapshot().commit("nothing").version == version


def test_dropped_table_is_not_readable_via_time_travel(store, pairs):
    first = (
        store.snapshot()
        .write(Append("t", pairs(("a", 1))), Append("u", pairs(("b", 2))))
        .commit("fill")
    )
    recreated = (
        first.drop(["t"])
        .commit("delete")
        .write(Append("t", pairs(("c", 3))))
        .commit("fill again")
    )
    recreated.commit("nothing")

    with pytest.raises(TableNotFoundError):
        store.snapshot(first.version).read("t")
    assert collect_sorted_rows(store.snapshot(first.version), "u") == [("b", 2)]
    assert collect_sorted_rows(store.snapshot(recreated.version)) == [("c", 3)]


def test_copied_store_reads_its_own_files(spark, store, pairs, tmp_path):
    store.snapshot().write(Append("t", pairs(("a", 1)))).commit("fill")
    shutil.copytree(urlparse(store.location).path, tmp_path / "copy")

    copied_store = Store(spark, str(tmp_path / "copy"))

    assert collect_sorted_rows(copied_store.snapshot()) == [("a", 1)]
    assert all(
        folder.startswith(copied_store.location)
        for folder in copied_store.snapshot().folders()
    )


def test_random_writes_match_in_memory_model_across_repartitioning(store, pairs):
    rng = random.Random(1)
    expected = [(key, 0) for key in "abcdefghijkl"]
    snapshot = store.snapshot().write(Append("t", pairs(*expected))).commit("base")
    for step in range(1, 11):
        rows = [(key, step) for key in rng.choices("abcdefgh", k=rng.randrange(5))]
        partitioning = {
            "partition_by": {2: "ascii(key) % 4", 7: "nullif(key, 'a')"}.get(step)
        }
        rows_to_replace = rows + [(rng.choice("abcdefghijkl"), 0)] if step % 3 else []
        write_op, extra_args = (
            (Upsert, [["key"], pairs(*rows_to_replace)])
            if rows_to_replace
            else (Append, [])
        )
        expected = [
            row for row in expected if row[0] not in dict(rows_to_replace)
        ] + rows

        snapshot = snapshot.write(
            write_op("t", pairs(*rows), *extra_args, **partitioning)
        ).commit("change")

        assert collect_sorted_rows(store.snapshot()) == sorted(expected)
        assert snapshot.count("t") == len(expected)


def test_compaction_preserves_rows_and_rewrites_only_fragmented_tables(store, pairs):
    base = store.snapshot().write(
        Append("t", pairs(("a", 9))), Append("u", pairs(("c", 3)))
    )
    base.write(Append("t", pairs(("b", 2)))).write(Append("t", pairs(("b", 2)))).commit(
        "fill"
    )

    compacted = store.compact()

    assert (
        collect_sorted_rows(compacted) == [("a", 9), ("b", 2), ("b", 2)]
        and len(compacted.tables["t"].parts) == 1
    )
    assert compacted.tables["u"].parts == base.tables["u"].parts
    assert store.compact().version == compacted.version


def test_history_records_row_counts_before_and_after_audited_commits(store, pairs):
    assert store.history().count() == 0
    first = (
        store.snapshot()
        .write(Append("t", pairs(("a", 1), ("b", 1))))
        .commit("fill", audit=["t"])
    )
    first.write(Upsert("t", pairs(("b", 2), ("c", 2)), ["key"])).commit(
        "merge", audit=["t"]
    )

    assert_same_rows(
        store.history().select("job", "rows_before", "rows_after", "rows_added"),
        [
            dict(job="fill", rows_before=None, rows_after=2, rows_added=2),
            dict(job="merge", rows_before=2, rows_after=3, rows_added=1),
        ],
    )


def test_only_folders_written_in_this_run_can_be_removed(spark, store, pairs):
    (folder,) = (
        store.snapshot().write(Append("t", pairs(("a", 1)))).commit("fill").folders()
    )

    assert not Store(spark, store.location).own_folders.remove(folder)
    assert not store.own_folders.remove(store.location)
    assert Path(urlparse(folder).path).exists()
    assert store.own_folders.remove(folder)
    assert not Path(urlparse(folder).path).exists()


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table 'absent'"):
        store.snapshot().read("absent")


def test_retained_rows_derive_partition_value_from_path(spark, pairs, tmp_path, capsys):
    partition_names = {
        "2019.AB": "2019AB",
        "../é 1\n=x": "1x",
        "-05": "05",
        "./": "other",
        "": "other",
        None: "other",
    }
    empty = Store(spark, str(tmp_path / "part=odd")).snapshot()
    base = empty.write(
        Append(
            "t",
            pairs(*((key, value) for key in partition_names for value in (1, 2))),
            partition_by="key",
        )
    )

    with patch.object(
        partitions, "write_counted", wraps=partitions.write_counted
    ) as write_spy:
        after = base.write(
            Upsert("t", pairs(*((key, 2) for key in partition_names)), ["value"])
        )

    assert_same_rows(after.read("t"), base.read("t"))
    assert set(
        map(tuple, after.read_named("t").select("key", "part").collect())
    ) == set(partition_names.items())
    retained_df, *_ = write_spy.call_args.args
    retained_df.explain()
    assert "regexp" not in capsys.readouterr().out
