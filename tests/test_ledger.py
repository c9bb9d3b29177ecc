"""One offset ledger shared by several jobs (all names are made up)."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlog.operators.offsets import partition_bounds
from fleetlog.plans.offsets import unread_ranges
from fleetlog.sinks import files
from fleetlog.sinks import ledger as ledgers
from tests.logs import ledger, log


def rows(store):
    return sorted(tuple(row) for row in store.read().collect())


def test_a_commit_overtaken_by_another_keeps_both(spark, tmp_path, monkeypatch):
    store = ledgers.LedgerStore(spark, str(tmp_path / "ledger"))
    store.replace(ledger(spark, [("a", "t", 0, 1), ("b", "t", 0, 1)]))
    waiting = [ledger(spark, [("b", "t", 0, 7), ("b", "t", 1, 8)])]

    def publish(*args):
        if waiting:  # the other job is faster between this one's read and its commit
            store.commit(waiting.pop())
        return files.publish(*args)

    monkeypatch.setattr(ledgers, "publish", publish)
    store.commit(ledger(spark, [("a", "t", 0, 5)]))
    assert rows(store) == [("a", "t", 0, 5), ("b", "t", 0, 7), ("b", "t", 1, 8)]


def test_no_commit_of_many_jobs_is_lost(spark, tmp_path):
    store = ledgers.LedgerStore(spark, str(tmp_path / "ledger"))

    def job(name):
        for until in (1, 2, 3):
            store.commit(ledger(spark, [(name, "t", part, until) for part in (0, 1)]))

    names = ["a", "A", "b", "c"]
    with ThreadPoolExecutor(len(names)) as jobs:
        list(jobs.map(job, names))
    assert rows(store) == sorted((name, "t", part, 3) for name in names for part in (0, 1))


def test_a_broken_version_in_the_way_is_reported(spark, tmp_path):
    store = ledgers.LedgerStore(spark, str(tmp_path / "ledger"))
    store.replace(ledger(spark, [("a", "t", 0, 1)]))
    (tmp_path / "ledger" / "v=00000002").mkdir()
    (tmp_path / "ledger" / "v=00000002" / "part").write_text("half")
    with pytest.raises(RuntimeError, match="in the way"):
        store.commit(ledger(spark, [("a", "t", 0, 2)]))
    assert rows(store) == [("a", "t", 0, 1)]


def test_renaming_through_the_file_context_refuses_an_existing_name(spark, tmp_path):
    for name in ("one", "two"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_text(name)
    one, two, target = (files._fs(spark, f"file://{tmp_path}/{name}")[1] for name in ("one", "two", "target"))
    assert files._rename_to_new(spark, one, target)
    assert not files._rename_to_new(spark, two, target)
    assert (tmp_path / "target" / "part").read_text() == "one"


def test_unread_ranges_stay_within_the_partition(spark):
    logs = log(spark, [("t", p, o, o, "k", "x") for p in range(4) for o in (10, 12)] + [("other", 0, 1, 1, "k", "x")])
    stored = ledger(spark, [("g", "t", 0, 11), ("g", "t", 1, 5), ("g", "t", 2, 99), ("h", "other", 0, 1)])
    found = unread_ranges(partition_bounds(logs), stored, "g").orderBy("partition").collect()
    assert [tuple(row) for row in found] == [("t", 0, 11, 13), ("t", 1, 10, 13), ("t", 2, 13, 13), ("t", 3, 10, 13)]
