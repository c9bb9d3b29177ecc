"""Streams end in the same tables as the batch jobs, across cuts, failures and restarts."""

import tempfile

from fleetlog.plans import devices
from fleetlog.plans.devices import POSITIONS, PROFILES, StateTables, read_state
from fleetlog.sinks.ledger import LedgerStore
from fleetlog.sources.streams import read_log_stream
from fleetlog.sources.tables import offset_ledger, record_log, state_cells
from fleetlog.streaming.jobs import start_state_stream
from tests.compare import normalise


def rows_of(df):
    return normalise(df.collect(), df.columns)


def run_state_stream(spark, kind, small, weights, seed):
    root = tempfile.mkdtemp(prefix=f"{kind.name}-stream-")
    for i, part in enumerate(record_log(spark, small).randomSplit(weights, seed=seed)):
        part.coalesce(1).write.parquet(f"{root}/in/s={i}")
    stream = read_log_stream(spark, f"{root}/in/*", max_files_per_trigger=1)
    tables = StateTables(f"{root}/tables")
    LedgerStore(spark, tables.ledger).replace(offset_ledger(spark, small))
    cells = state_cells(spark, small)
    state = {"failed": False}

    def fail_once(batch_id):
        if batch_id == "epoch-1" and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stop after data write")

    q = start_state_stream(spark, kind, stream, cells, tables, f"{root}/ckpt", "1 second", fail_once)
    try:
        q.processAllAvailable()
    except Exception:
        pass
    q.stop()
    q = start_state_stream(spark, kind, stream, cells, tables, f"{root}/ckpt", "1 second")
    q.processAllAvailable()
    q.stop()
    assert state["failed"]
    return read_state(spark, kind, tables)


def test_position_stream_equals_batch_merge(spark, small):
    got = run_state_stream(spark, POSITIONS, small, [1.0, 2.0, 1.0], 11)
    assert rows_of(got) == rows_of(devices.position_merge(spark, small))


def test_profile_stream_equals_batch_merge(spark, small):
    got = run_state_stream(spark, PROFILES, small, [3.0, 1.0], 5)
    assert rows_of(got) == rows_of(devices.profile_merge(spark, small))
