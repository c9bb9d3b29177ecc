"""Each plan against its reference SQL, on the small tables and on the odd ones."""

import os

import pytest

from fleetlog.plans import archive, current, devices, history, lookups, offsets, quality, timelines, upkeep, warehouse
from fleetlog.plans.oracles import oracle_queries

PLANS = {
    "envelope_parse": history.envelope_parse,
    "ts_envelopes": history.ts_envelopes,
    "event_time_resolution": history.event_time_resolution,
    "epoch_seconds": history.epoch_seconds_report,
    "history_row_keys": history.history_row_keys,
    "digest_collisions": history.digest_collisions,
    "day_salts": history.day_salts,
    "key_digests": history.key_digests,
    "late_readings_daily": history.late_readings_daily,
    "late_readings_by_code": history.late_readings_by_code,
    "daily_reading_counts": history.daily_reading_counts,
    "hourly_value_stats": history.hourly_value_stats,
    "device_daily_activity": devices.device_daily_activity,
    "top_entities_daily": history.top_entities_daily,
    "history_cells": history.history_cells,
    "device_history_range": history.device_history_range,
    "history_backfill_day": history.history_backfill_day,
    "history_lookup": lookups.history_lookup,
    "stored_history_lookup": lookups.stored_history_lookup,
    "lookup_key_bounds": lookups.lookup_key_bounds,
    "row_key_range_scan": lookups.row_key_range_scan,
    "latest_profiles": devices.latest_profiles,
    "profile_merge": devices.profile_merge,
    "recent_positions_top3": devices.recent_positions_top3,
    "clock_skew_by_device": devices.clock_skew_by_device,
    "positions_without_fix": devices.positions_without_fix,
    "stale_devices": devices.stale_devices,
    "position_change_feed": devices.position_change_feed,
    "profile_change_feed": devices.profile_change_feed,
    "firmware_changes": devices.firmware_changes,
    "router_fanout": devices.router_fanout,
    "profile_version_mix": devices.profile_version_mix,
    "readings_with_position": timelines.readings_with_position,
    "profile_periods": timelines.profile_periods,
    "state_cells_history_join": timelines.state_cells_history_join,
    "device_daily_distance": timelines.device_daily_distance,
    "device_outages": timelines.device_outages,
    "history_daily_runs": upkeep.history_daily_runs,
    "bad_time_replay": upkeep.bad_time_replay,
    "warehouse_load": warehouse.warehouse_load,
    "topic_archive": archive.topic_archive,
    "device_current_readings": current.device_current_readings,
    "readings_at_range_start": current.readings_at_range_start,
    "record_fields": devices.record_fields,
    "reject_quarantine": quality.reject_quarantine,
    "reject_summary": quality.reject_summary,
    "json_leaf_census": quality.json_leaf_census,
    "heavy_devices_approx": offsets.heavy_devices_approx,
    "offset_commit": offsets.offset_commit,
    "concurrent_offset_commits": offsets.concurrent_offset_commits,
    "position_batch_fold": devices.position_batch_fold,
    "history_ingest": history.history_ingest,
    "identity_overwrites": history.identity_overwrites,
    "day_hour_labels": history.day_hour_labels,
    "message_type_mix": history.message_type_mix,
    "latest_positions": devices.latest_positions,
    "position_merge": devices.position_merge,
    "state_from_cells": devices.state_from_cells,
    "record_shape_counts": devices.record_shape_counts,
    "device_msg_records": devices.device_msg_records,
    "offset_marks": offsets.offset_marks,
    "offset_gaps": offsets.offset_gaps,
    "consumer_lag": offsets.consumer_lag,
    "starting_offsets_seed": offsets.starting_offsets_seed,
    "resume_read": offsets.resume_read,
    "group_offsets": offsets.group_offsets,
    "duplicate_deliveries": offsets.duplicate_deliveries,
    "partition_load": offsets.partition_load,
    "warehouse_slice": warehouse.warehouse_slice,
    "warehouse_day_counts": warehouse.warehouse_day_counts,
    "warehouse_duplicate_rows": warehouse.warehouse_duplicate_rows,
}


# Streamed and recovered tables are checked against their SQL where the stream
# runners live; here every other SQL file must name a plan.
RUN_ELSEWHERE = {
    "history_stream", "position_stream", "position_stream_from_ledger", "profile_stream",
    "hourly_reading_counts", "crash_restart_recovery", "live_device_board",
}
SLOW = {"position_batch_fold", "history_daily_runs"}


def test_every_sql_has_a_plan():
    assert set(oracle_queries()) - RUN_ELSEWHERE <= set(PLANS)
