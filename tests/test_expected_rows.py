"""Every job gives the rows its DuckDB query states, on clean and on odd data."""

import pytest

from oracle import assert_same
from tidewater.plans import cdc, counters, lines, readings, words

PAIRS = [
    (words.word_count_batch, words.WORD_COUNT_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.word_top_k, words.WORD_TOP_K_SQL),
    (words.running_word_counts, words.RUNNING_WORD_COUNT_SQL),
    (words.text_lines, words.TEXT_LINES_SQL),
    (readings.readings_window_count_sum, readings.WINDOW_COUNT_SUM_SQL),
    (readings.readings_window_int_avg, readings.WINDOW_INT_AVG_SQL),
    (readings.readings_watermark_trace, readings.WATERMARK_TRACE_SQL),
    (readings.readings_late_rows, readings.LATE_ROWS_SQL),
    (readings.readings_window_count_sum_watermarked, readings.WINDOW_COUNT_SUM_WATERMARKED_SQL),
    (readings.readings_arrival_window_counts, readings.ARRIVAL_WINDOW_COUNTS_SQL),
    (readings.late_rate_per_sensor, readings.LATE_RATE_SQL),
    (readings.readings_evict_count, readings.EVICT_COUNT_SQL),
    (readings.readings_evict_time, readings.EVICT_TIME_SQL),
    (readings.readings_evict_delta, readings.EVICT_DELTA_SQL),
    (readings.readings_trigger_count_or_close, readings.TRIGGER_COUNT_OR_CLOSE_SQL),
    (readings.readings_pane_summary, readings.PANE_SUMMARY_SQL),
    (readings.trigger_late_refire, readings.TRIGGER_LATE_REFIRE_SQL),
    (readings.session_window_count_sum, readings.SESSION_WINDOW_COUNT_SUM_SQL),
    (readings.sensor_level_reduce, readings.SENSOR_LEVEL_REDUCE_SQL),
    (readings.running_level_total, readings.RUNNING_LEVEL_TOTAL_SQL),
    (readings.running_level_max, readings.RUNNING_LEVEL_MAX_SQL),
    (readings.sensor_partition_custom, readings.SENSOR_PARTITION_CUSTOM_SQL),
    (readings.sensor_partition_counts, readings.SENSOR_PARTITION_COUNTS_SQL),
    (lines.sensor_lines_parse, lines.SENSOR_LINES_PARSE_SQL),
    (lines.sensor_lines_reject_report, lines.SENSOR_LINES_REJECT_REPORT_SQL),
    (lines.window_avg_processing_time_job, lines.WINDOW_AVG_PROCESSING_TIME_SQL),
    (lines.window_count_evictor_job, lines.WINDOW_COUNT_EVICTOR_SQL),
    (lines.window_time_evictor_job, lines.WINDOW_TIME_EVICTOR_SQL),
    (lines.window_delta_evictor_job, lines.WINDOW_DELTA_EVICTOR_SQL),
    (lines.window_event_trigger_job, lines.WINDOW_EVENT_TRIGGER_SQL),
    (lines.window_custom_watermark_report_job, lines.WINDOW_CUSTOM_WATERMARK_REPORT_SQL),
    (lines.topic_window_report_stream, lines.TOPIC_WINDOW_REPORT_SQL),
    (lines.topic_read_earliest, lines.TOPIC_READ_EARLIEST_SQL),
    (lines.topic_write_values, lines.TOPIC_WRITE_VALUES_SQL),
    (lines.topic_write_keyed, lines.TOPIC_WRITE_KEYED_SQL),
    (lines.topic_deliver_once, lines.TOPIC_DELIVER_ONCE_SQL),
    (lines.line_stream_ingest, lines.LINE_STREAM_INGEST_SQL),
    (lines.feed_running_count, lines.FEED_RUNNING_COUNT_SQL),
    (lines.running_count_resume, lines.RUNNING_COUNT_RESUME_SQL),
    (counters.counter_reshard_split, counters.RESHARD_SPLIT_SQL),
    (counters.counter_reshard_union, counters.RESHARD_UNION_SQL),
    (cdc.cdc_change_ingest, cdc.CDC_CHANGE_INGEST_SQL),
    (cdc.cdc_current_table, cdc.CDC_CURRENT_TABLE_SQL),
    (cdc.cdc_group_count, cdc.CDC_GROUP_COUNT_SQL),
    (cdc.cdc_row_history, cdc.CDC_ROW_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_expected_rows(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hourly_rollup(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(readings.sensor_hourly_rollup(spark, data_dir), readings.SENSOR_HOURLY_ROLLUP_SQL,
                data_dir)
