"""Streaming forms of the jobs give the rows their DuckDB queries state, on odd data."""

import pytest

from oracle import assert_same
from tidewater.plans import cdc, lines, readings, streams, words

PAIRS = [
    (streams.line_stream_ingest, lines.LINE_STREAM_INGEST_SQL),
    (streams.readings_stream_ingest, readings.READINGS_STREAM_INGEST_SQL),
    (streams.sensor_lines_parse, lines.SENSOR_LINES_PARSE_SQL),
    (streams.running_level_total, readings.RUNNING_LEVEL_TOTAL_SQL),
    (streams.running_level_max, readings.RUNNING_LEVEL_MAX_SQL),
    (streams.feed_running_count, lines.FEED_RUNNING_COUNT_SQL),
    (streams.running_count_resume, lines.RUNNING_COUNT_RESUME_SQL),
    (streams.word_count_running_stream, words.RUNNING_WORD_COUNT_SQL),
    (streams.word_count_batch_mode_stream, words.WORD_COUNT_SQL),
    (streams.word_count_checkpointed, words.WORD_COUNT_SQL),
    (streams.readings_window_count_sum_watermarked, readings.WINDOW_COUNT_SUM_WATERMARKED_SQL),
    (streams.readings_late_rows, readings.LATE_ROWS_SQL),
    (streams.late_window_corrections, readings.LATE_WINDOW_CORRECTIONS_SQL),
    (streams.sensor_status_table, readings.SENSOR_STATUS_SQL),
    (streams.readings_trigger_count_or_close, readings.TRIGGER_COUNT_OR_CLOSE_SQL),
    (streams.readings_arrival_window_counts, readings.ARRIVAL_WINDOW_COUNTS_SQL),
    (streams.window_avg_processing_time_job, lines.WINDOW_AVG_PROCESSING_TIME_SQL),
    (streams.window_count_evictor_job, lines.WINDOW_COUNT_EVICTOR_SQL),
    (streams.window_time_evictor_job, lines.WINDOW_TIME_EVICTOR_SQL),
    (streams.window_delta_evictor_job, lines.WINDOW_DELTA_EVICTOR_SQL),
    (streams.window_event_trigger_job, lines.WINDOW_EVENT_TRIGGER_SQL),
    (streams.window_custom_watermark_report_job, lines.WINDOW_CUSTOM_WATERMARK_REPORT_SQL),
    (streams.topic_window_report_stream, lines.TOPIC_WINDOW_REPORT_SQL),
    (streams.topic_read_earliest, lines.TOPIC_READ_EARLIEST_SQL),
    (streams.topic_write_values, lines.TOPIC_WRITE_VALUES_SQL),
    (streams.topic_write_keyed, lines.TOPIC_WRITE_KEYED_SQL),
    (streams.topic_deliver_once, lines.TOPIC_DELIVER_ONCE_SQL),
    (streams.hourly_file_sink, streams.HOURLY_FILE_SINK_SQL),
    (streams.database_append_load, streams.DATABASE_APPEND_LOAD_SQL),
    (streams.database_exactly_once_load, streams.DATABASE_EXACTLY_ONCE_LOAD_SQL),
    (streams.cdc_change_ingest, cdc.CDC_CHANGE_INGEST_SQL),
    (streams.cdc_upsert_target, cdc.CDC_CURRENT_TABLE_SQL),
    (streams.cdc_group_count, cdc.CDC_GROUP_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_matches_expected_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
