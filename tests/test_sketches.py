"""Approximate jobs stay within their stated error bounds (exact answers from DuckDB)."""

import pytest

from oracle import duck
from tidewater.plans import readings, words
from tidewater.plans.words import WORD_COUNT_SQL


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_hitters_bounds(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    phi, eps = 0.001, 0.0001
    exact = dict(duck(data_dir).execute(WORD_COUNT_SQL).fetchall())
    n = sum(exact.values())
    got = {r["word"]: r["est_cnt"] for r in
           words.approx_word_heavy_hitters(spark, data_dir, phi, eps).collect()}
    for word, cnt in exact.items():
        if cnt >= phi * n:
            assert word in got, word
    for word, est in got.items():
        assert exact[word] >= (phi - eps) * n
        assert exact[word] - eps * n <= est <= exact[word] + eps * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_sensors_per_hour_within_five_percent(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    exact = dict(duck(data_dir).execute(
        "SELECT ts - (ts % 3600000) AS w, count(DISTINCT id) FROM readings "
        "WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1").fetchall())
    got = {r["window_start"]: r["approx_ids"] for r in
           readings.approx_distinct_sensors_per_window(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for w, e in exact.items():
        assert abs(got[w] - e) <= 0.05 * e


def test_level_percentiles_rank_error(spark, odd_dir):
    con = duck(odd_dir)
    values = {}
    for _, sensor, vc in con.execute("SELECT DISTINCT seq, id, vc FROM readings "
                                     "WHERE id IS NOT NULL AND vc IS NOT NULL").fetchall():
        values.setdefault(sensor, []).append(vc)
    rows = readings.approx_level_percentiles_per_sensor(spark, odd_dir).collect()
    assert {r["id"] for r in rows} == set(values)
    for r in rows:
        vs = values[r["id"]]
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_disorder_profile(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    con = duck(data_dir)
    rows = con.execute("""
        WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM readings
                   WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL),
        m AS (SELECT id, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) - ts AS lag FROM r)
        SELECT id, count(*), count(*) FILTER (WHERE lag > 0), max(lag) FILTER (WHERE lag > 0),
               list(lag) FILTER (WHERE lag > 0) FROM m GROUP BY id""").fetchall()
    exact = {r[0]: r[1:] for r in rows}
    got = {r["id"]: r for r in readings.disorder_profile_per_sensor(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for sensor, (n, behind, max_lag, lags) in exact.items():
        r = got[sensor]
        assert (r["readings"], r["behind"], r["max_lag_ms"]) == (n, behind, max_lag)
        if behind:
            v = r["p95_lag_ms"]
            assert v in lags
            assert sum(x < v for x in lags) <= 0.95 * behind + 0.01 * behind + 1
            assert sum(x <= v for x in lags) >= 0.95 * behind - 0.01 * behind - 1
        else:
            assert r["p95_lag_ms"] is None


def test_ingest_delay_per_feed(spark, odd_dir):
    from tidewater.plans import lines
    con = duck(odd_dir)
    exact = {r[0]: (r[1], r[2], r[3]) for r in con.execute(f"""
        SELECT feed, count(*), max(d), list(d) FROM (
          SELECT feed, epoch_us(arrived_at) // 1000 - ts AS d FROM ({lines._USED.replace(
              "SELECT seq, arrived_at, id,", "SELECT seq, arrived_at, feed, id,")}))
        GROUP BY feed""").fetchall()}
    got = {r["feed"]: r for r in lines.ingest_delay_per_feed(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for feed, (n, mx, ds) in exact.items():
        r = got[feed]
        assert (r["lines"], r["max_delay_ms"]) == (n, mx)
        for q, v in ((0.5, r["p50_delay_ms"]), (0.95, r["p95_delay_ms"])):
            assert v in ds
            assert sum(x < v for x in ds) <= q * n + 0.01 * n + 1
            assert sum(x <= v for x in ds) >= q * n - 0.01 * n - 1


def test_distinct_count_includes_the_empty_string(spark):
    from tidewater.operators.sketches import approx_distinct
    df = spark.createDataFrame([(1, ""), (1, "a"), (1, None)], "k int, id string")
    assert [r["approx"] for r in approx_distinct(df, ["k"], "id").collect()] == [2.0]


def test_text_scan_keeps_numeric_file_names(spark, tmp_path):
    from tidewater.sources.text import text_scan
    (tmp_path / "name=007").mkdir()
    (tmp_path / "name=007" / "part.txt").write_text("one\n")
    assert [tuple(r) for r in text_scan(spark, str(tmp_path), "name").collect()] == [("007", 1, "one")]
