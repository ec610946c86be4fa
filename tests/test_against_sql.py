"""Each job against its reference SQL run by DuckDB on the same files: at sf0.01,
and on the odd copy of the tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from oracle import compare
from tidemark.plans import (
    custom,
    event_windows,
    feeds,
    ingest,
    joins,
    keyed_state,
    layout,
    processing_windows,
    reports,
    rolling,
    routing,
    streams,
    words,
)

CASES = [
    (feeds.gauge_feed_quality, feeds.GAUGE_FEED_QUALITY_SQL),
    (feeds.gauge_history, feeds.GAUGE_HISTORY_SQL),
    (streams.latest_gauge_levels, streams.LATEST_GAUGE_LEVELS_SQL),
    (ingest.parse_gauge_lines, ingest.PARSE_GAUGE_LINES_SQL),
    (ingest.gauge_line_rejects, ingest.GAUGE_LINE_REJECTS_SQL),
    (ingest.parse_pump_lines, ingest.PARSE_PUMP_LINES_SQL),
    (ingest.parse_tick_lines, ingest.PARSE_TICK_LINES_SQL),
    (event_windows.monotonic_window_contents, event_windows.MONOTONIC_WINDOW_CONTENTS_SQL),
    (event_windows.bounded_delay_window_contents, event_windows.BOUNDED_DELAY_WINDOW_CONTENTS_SQL),
    (event_windows.late_window_firings, event_windows.LATE_WINDOW_FIRINGS_SQL),
    (event_windows.late_rows, event_windows.LATE_ROWS_SQL),
    (event_windows.watermark_column, event_windows.WATERMARK_COLUMN_SQL),
    (event_windows.late_data_summary, event_windows.LATE_DATA_SUMMARY_SQL),
    (event_windows.tumbling_event_sum, event_windows.TUMBLING_EVENT_SUM_SQL),
    (event_windows.sliding_event_counts, event_windows.SLIDING_EVENT_COUNTS_SQL),
    (event_windows.sliding_all_counts, event_windows.SLIDING_ALL_COUNTS_SQL),
    (event_windows.parity_windows, event_windows.PARITY_WINDOWS_SQL),
    (event_windows.hourly_sensor_summary, event_windows.HOURLY_SENSOR_SUMMARY_SQL),
    (event_windows.window_top_n, event_windows.WINDOW_TOP_N_SQL),
    (processing_windows.processing_window_reduce, processing_windows.PROCESSING_WINDOW_REDUCE_SQL),
    (processing_windows.processing_window_sum, processing_windows.PROCESSING_WINDOW_SUM_SQL),
    (processing_windows.processing_window_contents, processing_windows.PROCESSING_WINDOW_CONTENTS_SQL),
    (processing_windows.sliding_processing_counts, processing_windows.SLIDING_PROCESSING_COUNTS_SQL),
    (processing_windows.processing_sessions, processing_windows.PROCESSING_SESSIONS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    (joins.history_join, joins.HISTORY_JOIN_SQL),
    (joins.window_join, joins.WINDOW_JOIN_SQL),
    (joins.interval_join, joins.INTERVAL_JOIN_SQL),
    (joins.interval_join_late, joins.INTERVAL_JOIN_LATE_SQL),
    (joins.station_activity, joins.STATION_ACTIVITY_SQL),
    (joins.pump_level_windows, joins.PUMP_LEVEL_WINDOWS_SQL),
    (keyed_state.jump_alert, keyed_state.JUMP_ALERT_SQL),
    (keyed_state.ttl_last_value, keyed_state.TTL_LAST_VALUE_SQL),
    (keyed_state.ttl_write_only, keyed_state.TTL_WRITE_ONLY_SQL),
    (keyed_state.event_deadline, keyed_state.EVENT_DEADLINE_SQL),
    (keyed_state.processing_deadline, keyed_state.PROCESSING_DEADLINE_SQL),
    (keyed_state.inactivity_alert, keyed_state.INACTIVITY_ALERT_SQL),
    (rolling.rolling_sum, rolling.ROLLING_SUM_SQL),
    (rolling.rolling_reduce, rolling.ROLLING_REDUCE_SQL),
    (rolling.rolling_max, rolling.ROLLING_MAX_SQL),
    (rolling.rolling_max_by, rolling.ROLLING_MAX_BY_SQL),
    (rolling.running_avg, rolling.RUNNING_AVG_SQL),
    (rolling.level_histogram, rolling.LEVEL_HISTOGRAM_SQL),
    (rolling.running_top3, rolling.RUNNING_TOP3_SQL),
    (rolling.count_tumbling, rolling.COUNT_TUMBLING_SQL),
    (rolling.count_sliding, rolling.COUNT_SLIDING_SQL),
    (routing.project_sensor_ids, routing.PROJECT_SENSOR_IDS_SQL),
    (routing.filter_sensor, routing.FILTER_SENSOR_SQL),
    (routing.conditional_expand, routing.CONDITIONAL_EXPAND_SQL),
    (routing.route_split, routing.ROUTE_SPLIT_SQL),
    (routing.threshold_alert, routing.THRESHOLD_ALERT_SQL),
    (routing.union_values, routing.UNION_VALUES_SQL),
    (routing.co_map_origins, routing.CO_MAP_ORIGINS_SQL),
    (routing.increment_values, routing.INCREMENT_VALUES_SQL),
    (streams.land_gauge_stream, streams.LAND_GAUGE_STREAM_SQL),
    (streams.word_count_stream, streams.WORD_COUNT_STREAM_SQL),
    (streams.rolling_sum_table, streams.ROLLING_SUM_TABLE_SQL),
    (streams.alert_stream, streams.ALERT_STREAM_SQL),
    (streams.sustained_level_alarm, streams.SUSTAINED_LEVEL_ALARM_SQL),
    (streams.custom_two_input_stream, custom.CUSTOM_TWO_INPUT_SQL),
    (streams.count_sliding_stream, rolling.COUNT_SLIDING_SQL),
    (streams.late_window_firings_stream, event_windows.LATE_WINDOW_FIRINGS_SQL),
    (streams.interval_join_late_stream, joins.INTERVAL_JOIN_LATE_SQL),
    (streams.event_deadline_stream, streams.EVENT_DEADLINE_STREAM_SQL),
    (streams.processing_window_sum_stream, processing_windows.PROCESSING_WINDOW_SUM_SQL),
    (streams.processing_sessions_stream, processing_windows.PROCESSING_SESSIONS_SQL),
    (streams.window_top_n_stream, streams.WINDOW_TOP_N_STREAM_SQL),
    (streams.window_join_stream, streams.WINDOW_JOIN_STREAM_SQL),
    (streams.rolling_sum_stream, rolling.ROLLING_SUM_SQL),
    (streams.running_top3_stream, rolling.RUNNING_TOP3_SQL),
    (streams.ttl_last_value_stream, keyed_state.TTL_LAST_VALUE_SQL),
    (streams.ttl_write_only_stream, keyed_state.TTL_WRITE_ONLY_SQL),
    (custom.custom_scalar_map, custom.CUSTOM_SCALAR_MAP_SQL),
    (custom.custom_row_expand, routing.CONDITIONAL_EXPAND_SQL),
    (custom.custom_fold, custom.CUSTOM_FOLD_SQL),
    (custom.custom_window_function, custom.CUSTOM_WINDOW_FUNCTION_SQL),
    (custom.custom_keyed_process, custom.CUSTOM_KEYED_PROCESS_SQL),
    (custom.custom_join_pair, custom.CUSTOM_JOIN_PAIR_SQL),
    (custom.custom_two_input, custom.CUSTOM_TWO_INPUT_SQL),
    (layout.partition_custom, layout.PARTITION_CUSTOM_SQL),
    (reports.daily_gauge_report, reports.DAILY_GAUGE_REPORT_SQL),
    (reports.pump_run_effect, reports.PUMP_RUN_EFFECT_SQL),
    (streams.gauge_uptime_stream, streams.GAUGE_UPTIME_STREAM_SQL),
    (streams.level_percentile_stream, streams.LEVEL_PERCENTILE_STREAM_SQL),
    (streams.level_spikes_stream, streams.LEVEL_SPIKES_STREAM_SQL),
    (streams.pump_levels_stream, streams.PUMP_LEVELS_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{folder} is not present")
    ok, message = compare(job(spark, data_dir), sql, data_dir)
    assert ok, message
