"""Level series: hand-made cases, and blocks so small that every sensor spans many of them."""

import random

import pytest

from oracle import assert_same, rows_of_spark
from tidewater.operators import cdc as cdc_operators
from tidewater.operators import levels
from tidewater.plans import cdc
from tidewater.plans import levels as jobs

PAIRS = [
    (jobs.sensor_level_despike, jobs.SENSOR_LEVEL_DESPIKE_SQL),
    (jobs.sensor_flood_alarms, jobs.SENSOR_FLOOD_ALARMS_SQL),
    (jobs.network_level_overview, jobs.NETWORK_LEVEL_OVERVIEW_SQL),
    (jobs.feed_reconciliation, jobs.FEED_RECONCILIATION_SQL),
    (cdc.cdc_feed_audit, cdc.CDC_FEED_AUDIT_SQL),
]
READING = "seq long, id string, ts long, vc int"


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_expected_rows(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, data_dir), sql, data_dir)


def _series(spark, values, sensor="a"):
    return spark.createDataFrame([(i, sensor, 1000 * i, v) for i, v in enumerate(values)], READING)


def test_spike_takes_the_median(spark):
    rows = levels.despike(_series(spark, [10, 12, 900, 11, 13]), 50).orderBy("seq").collect()
    assert [(r.is_spike, r.clean_vc) for r in rows] == [(False, 10), (False, 12), (True, 12), (False, 11), (False, 13)]


def test_small_blocks_change_nothing(spark):
    """One clock far ahead, one far behind, equal times, and sensors from one reading to hundreds."""
    rng = random.Random(5)
    rows = [(i, rng.choice("aaaaaab"), rng.randrange(400) * 1000, rng.choice([5, 85, 95, 300])) for i in range(700)]
    rows += [(1000, "a", 1 << 60, 95), (1001, "a", -(1 << 60), 95), (1002, "once", 7, 95)]
    readings = spark.createDataFrame(rows, READING)
    for run in (lambda n: levels.despike(readings, 50, n), lambda n: levels.alarm_spells(readings, 90, 80, n)):
        assert rows_of_spark(run(3)) == rows_of_spark(run(1 << 20))
    series = {}
    for seq, sensor, ts, vc in sorted(rows, key=lambda r: (r[2], r[0])):
        series.setdefault(sensor, []).append((seq, vc))
    want = {}
    for line in series.values():
        for i, (seq, _) in enumerate(line):
            want[seq] = [line[j][1] if 0 <= j < len(line) else None for j in (i - 2, i - 1, i + 1, i + 2)]
    assert {r.seq: r.around for r in levels.with_neighbours(readings, 2, 3).collect()} == want


def test_levels_between_the_marks_keep_an_alarm_on(spark):
    got = levels.alarm_spells(_series(spark, [85, 90, 85, 120, 79, 89, 95]), 90, 80).orderBy("start_seq").collect()
    assert [tuple(r) for r in got] == [(1, "a", 1000, 4000, 3, 120), (6, "a", 6000, None, 1, 95)]


def test_a_level_holds_for_ten_minutes(spark):
    rows = [(0, "a", 60_000, 10), (1, "a", 60_001, 20), (2, "b", 120_000, 4), (3, "b", 120_000, 6), (4, "c", (1 << 63) - 1, 1)]
    got = {r.minute_ms: (r.sensors, r.total, r.mean_level) for r in levels.network_level(spark.createDataFrame(rows, READING)).collect()}
    assert got == {60_000: (1, 10, 10.0)} | {m * 60_000: (2, 26, 13.0) for m in range(2, 12)}


def test_windows_of_two_feeds(spark):
    lines = spark.createDataFrame([(0, "a", 1, 5), (1, "a", -1, 7), (2, "a", 20, 1), (3, "b", 1 << 62, 0)], READING)
    readings = spark.createDataFrame([(0, "a", 9_999, 5), (1, "a", -1, 8), (2, "a", 50_000, 0)], READING)
    got = {r.id: tuple(r)[1:] for r in levels.reconcile_feeds(lines, readings).collect()}
    assert got == {"a": (1, 1, 1, 1), "b": (0, 0, 1, 0)}


def test_a_lost_change_is_found_at_the_next_one(spark):
    image = "struct<id:string,name:string>"
    schema = f"op string, id string, before {image}, after {image}, file string, pos long, row int, is_snapshot boolean, ts_ms long"
    a, b, c = ("1", "a"), ("1", "b"), ("1", None)
    steps = [("r", None, a, True), ("u", a, b, False), ("u", c, a, False), ("d", a, None, False), ("c", None, c, False), ("d", c, None, False),
             ("u", c, a, False)]
    changes = spark.createDataFrame([(op, "1", before, after, f"f{i // 3}", i, 0, snap, 0) for i, (op, before, after, snap) in enumerate(steps)], schema)
    got = {r.pos: r.left for r in cdc_operators.contradictions(changes).collect()}
    assert got == {2: b, 6: None}
