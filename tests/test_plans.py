"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from tidewater.plans import cdc, counters, levels, lines, readings, words

JVM_ONLY = [
    words.word_count_batch, words.word_top_k, words.running_word_counts,
    readings.readings_window_count_sum, readings.readings_watermark_trace,
    readings.readings_window_count_sum_watermarked, readings.readings_evict_count,
    readings.readings_evict_time, readings.readings_evict_delta,
    readings.readings_trigger_count_or_close, readings.readings_pane_summary,
    readings.trigger_late_refire, readings.session_window_count_sum,
    readings.running_level_total, readings.sensor_partition_counts,
    readings.approx_distinct_sensors_per_window, readings.approx_level_percentiles_per_sensor,
    lines.sensor_lines_parse, lines.window_event_trigger_job, lines.running_count_resume,
    counters.counter_reshard_split, cdc.cdc_current_table, cdc.cdc_group_count_changelog,
    levels.sensor_level_despike, levels.sensor_flood_alarms, levels.network_level_overview, levels.feed_reconciliation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_batch_plans_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    df = readings.readings_window_count_sum(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in plan


def test_last_two_per_pane_are_limited_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(readings.readings_evict_count(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") >= 2


def test_watermark_plans_have_no_separate_dedup_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(readings.readings_watermark_trace(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One shuffle clusters rows by block for the scan; the others carry only block folds.
    full_row_exchanges = [line for line in plan.splitlines()
                          if "Exchange hashpartitioning(__blk" in line]
    assert len(full_row_exchanges) <= 2
    assert "hashpartitioning(seq" not in plan
