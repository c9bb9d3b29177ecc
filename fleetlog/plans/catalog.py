"""Every batch query and job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlog.plans import archive, current, devices, history, lookups, offsets, quality, timelines, upkeep, warehouse

Query = Callable[[SparkSession, str], DataFrame]


def batch_queries() -> dict[str, Query]:
    """Name -> function of ``(spark, tables_dir)``."""
    return {
        "history_ingest": history.history_ingest,
        "history_backfill_day": history.history_backfill_day,
        "envelope_parse": history.envelope_parse,
        "ts_envelopes": history.ts_envelopes,
        "event_time_resolution": history.event_time_resolution,
        "epoch_seconds": history.epoch_seconds_report,
        "day_hour_labels": history.day_hour_labels,
        "message_type_mix": history.message_type_mix,
        "envelope_field_census": history.envelope_field_census,
        "day_salts": history.day_salts,
        "key_digests": history.key_digests,
        "history_row_keys": history.history_row_keys,
        "digest_collisions": history.digest_collisions,
        "identity_overwrites": history.identity_overwrites,
        "late_readings_daily": history.late_readings_daily,
        "lateness_quantiles": history.lateness_quantiles,
        "late_readings_by_code": history.late_readings_by_code,
        "daily_reading_counts": history.daily_reading_counts,
        "hourly_value_stats": history.hourly_value_stats,
        "top_entities_daily": history.top_entities_daily,
        "history_cells": history.history_cells,
        "device_history_range": history.device_history_range,
        "history_lookup": lookups.history_lookup,
        "stored_history_lookup": lookups.stored_history_lookup,
        "lookup_key_bounds": lookups.lookup_key_bounds,
        "row_key_range_scan": lookups.row_key_range_scan,
        "position_merge": devices.position_merge,
        "profile_merge": devices.profile_merge,
        "position_batch_fold": devices.position_batch_fold,
        "latest_positions": devices.latest_positions,
        "device_daily_activity": devices.device_daily_activity,
        "latest_profiles": devices.latest_profiles,
        "recent_positions_top3": devices.recent_positions_top3,
        "clock_skew_by_device": devices.clock_skew_by_device,
        "position_change_feed": devices.position_change_feed,
        "profile_change_feed": devices.profile_change_feed,
        "positions_without_fix": devices.positions_without_fix,
        "stale_devices": devices.stale_devices,
        "firmware_changes": devices.firmware_changes,
        "router_fanout": devices.router_fanout,
        "profile_version_mix": devices.profile_version_mix,
        "state_from_cells": devices.state_from_cells,
        "state_to_cells": devices.state_to_cells,
        "record_fields": devices.record_fields,
        "record_shape_counts": devices.record_shape_counts,
        "device_msg_records": devices.device_msg_records,
        "offset_marks": offsets.offset_marks,
        "offset_gaps": offsets.offset_gaps,
        "partition_load": offsets.partition_load,
        "duplicate_deliveries": offsets.duplicate_deliveries,
        "consumer_lag": offsets.consumer_lag,
        "group_offsets": offsets.group_offsets,
        "resume_read": offsets.resume_read,
        "starting_offsets_seed": offsets.starting_offsets_seed,
        "offset_commit": offsets.offset_commit,
        "concurrent_offset_commits": offsets.concurrent_offset_commits,
        "heavy_devices_approx": offsets.heavy_devices_approx,
        "distinct_devices_daily_approx": offsets.distinct_devices_daily_approx,
        "reject_quarantine": quality.reject_quarantine,
        "reject_summary": quality.reject_summary,
        "json_leaf_census": quality.json_leaf_census,
        "warehouse_slice": warehouse.warehouse_slice,
        "warehouse_day_counts": warehouse.warehouse_day_counts,
        "warehouse_duplicate_rows": warehouse.warehouse_duplicate_rows,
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
    }
