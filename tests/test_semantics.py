"""Golden cases for the rules that are easy to get wrong, on small hand-made rows."""

from pyspark.sql import functions as F

from tidewater.functions.hashing import java_string_hash, masked_partition
from tidewater.operators import cdc, evictors, windows
from tidewater.operators.counters import reshard_split, reshard_union
from tidewater.operators.prefix import ordered_prefix
from tidewater.operators.sessions import session_windows
from tidewater.operators.watermark import drop_late, mark_late, watermark_trace

READING = "seq bigint, id string, ts bigint, vc int"


def test_java_hash_and_partition(spark):
    cases = {"0": (48, 0), "10": (1567, 3), "s1": (3614, 2), "sensor_1": (1262115052, 0),
             "polygenelubricants": (0, 0), "水位": (879001, 1), "\U0001F600": (1772899, 3),
             "": (0, 0)}
    df = spark.createDataFrame([(k,) for k in cases], "id string")
    rows = df.select("id", (java_string_hash("id") % 2147483648).alias("h"),
                     masked_partition("id", 4).alias("p")).collect()
    assert {r["id"]: (r["h"], r["p"]) for r in rows} == cases


# Twelve readings, ts in seconds; seq is the position in the list.
F4 = [("s1", 1, 10), ("s1", 2, 3), ("s2", 3, 7), ("s1", 4, 8), ("s1", 5, 4), ("s1", 7, 6),
      ("s1", 9, 5), ("s1", 10, 2), ("s2", 12, -3), ("s2", 13, -4), ("s1", 19, 9), ("s1", 20, 1)]


def _f4(spark, rows=F4):
    return spark.createDataFrame([(i + 1, k, t * 1000, v) for i, (k, t, v) in enumerate(rows)],
                                 READING)


def _panes(df):
    return {(r["id"], r["window_start"] // 1000): (r["cnt"], r["total"]) for r in df.collect()}


def test_window_evictors_and_average(spark):
    kept = drop_late(_f4(spark), 10_000, 0, rows_per_block=2)
    assert _panes(windows.window_count_sum(kept)) == {
        ("s1", 0): (6, 36), ("s1", 10): (2, 11), ("s1", 20): (1, 1), ("s2", 0): (1, 7),
        ("s2", 10): (2, -7)}
    avg = {(r["id"], r["window_start"] // 1000): r["avg_vc"]
           for r in windows.window_int_avg(kept).collect()}
    assert avg == {("s1", 0): 6, ("s1", 10): 5, ("s1", 20): 1, ("s2", 0): 7, ("s2", 10): -3}
    assert _panes(evictors.evict_count(kept, 2)) == {
        ("s1", 0): (2, 11), ("s1", 10): (2, 11), ("s1", 20): (1, 1), ("s2", 0): (1, 7),
        ("s2", 10): (2, -7)}
    assert _panes(evictors.evict_delta(kept, 2)) == {
        ("s1", 0): (5, 33), ("s1", 10): (1, 9), ("s1", 20): (1, 1), ("s2", 0): (1, 7),
        ("s2", 10): (2, -7)}
    kept20 = drop_late(_f4(spark), 20_000, 0, rows_per_block=2)
    assert _panes(evictors.evict_time(kept20, 10_000)) == {
        ("s1", 0): (2, 11), ("s1", 20): (1, 1), ("s2", 0): (2, -7)}


def test_arrival_order_decides_last(spark):
    df = _f4(spark, [("s1", 8, 1), ("s1", 2, 20), ("s1", 9, 5), ("s1", 3, 7)])
    panes = df.withColumn("window_start", F.lit(0)).withColumn("window_end", F.lit(10_000))
    assert _panes(evictors.evict_count(panes, 2)) == {("s1", 0): (2, 12)}
    assert _panes(evictors.evict_delta(panes, 2)) == {("s1", 0): (2, 27)}


# Disorder: levels are powers of two, so a sum shows which rows were kept.
F5 = [("s1", 1, 1), ("s1", 12, 2), ("s1", 3, 4), ("s1", 14, 8), ("s1", 9, 16), ("s2", 15, 32),
      ("s1", 8, 64), ("s1", 11, 128)]


def test_watermark_trace_and_late_rows(spark):
    df = _f4(spark, F5)
    trace = {r["seq"]: r["watermark_ms"]
             for r in watermark_trace(df, 5_000, rows_per_block=3).collect()}
    assert trace == {1: None, 2: -4001, 3: 6999, 4: 6999, 5: 8999, 6: 8999, 7: 9999, 8: 9999}
    late = [r["seq"] for r in mark_late(df, 10_000, 5_000, rows_per_block=3).where("late").collect()]
    assert late == [7]
    assert _panes(windows.window_count_sum(drop_late(df, 10_000, 5_000))) == {
        ("s1", 0): (3, 21), ("s1", 10): (3, 138), ("s2", 10): (1, 32)}
    assert _panes(windows.window_count_sum(drop_late(df, 10_000, 0)))[("s1", 0)] == (1, 1)


def test_prefix_blocks_agree_with_single_scan(spark):
    rows = [(i, f"k{i % 3}", (i * 7919) % 101) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq bigint, k string, v int")
    for op in ("sum", "max", "count"):
        for inclusive in (True, False):
            got = {r["seq"]: r["out"] for r in ordered_prefix(
                df, "v", ["seq"], "out", op=op, keys=["k"], inclusive=inclusive,
                rows_per_block=7).collect()}
            want = {}
            for seq, k, v in rows:
                prior = [w for s, kk, w in rows if kk == k and (s <= seq if inclusive else s < seq)]
                if op == "sum":
                    want[seq] = sum(prior)
                elif op == "count":
                    want[seq] = len(prior)
                else:
                    want[seq] = max(prior) if prior else None
            assert got == want, (op, inclusive)


def test_sessions_merge_at_exact_gap(spark):
    rows = [("a", 0, 1), ("a", 10, 2), ("a", 21, 4), ("a", 5, 8), ("b", 100, 16)]
    df = _f4(spark, rows)
    got = {(r["id"], r["session_start"]): (r["session_end"], r["cnt"], r["total"])
           for r in session_windows(df, 10_000, rows_per_block=2).collect()}
    assert got == {("a", 0): (20_000, 3, 11), ("a", 21_000): (31_000, 1, 4),
                   ("b", 100_000): (110_000, 1, 16)}


def test_reshard(spark):
    saved = spark.createDataFrame([(1, 0, 3), (1, 1, 4), (1, 2, 5)],
                                  "checkpoint_id bigint, shard int, cnt bigint")
    split = {(r["shard"]): r["cnt"] for r in reshard_split(saved, 2).collect()}
    union = {(r["shard"]): r["cnt"] for r in reshard_union(saved, 2).collect()}
    assert split == {0: 8, 1: 4} and union == {0: 12, 1: 12}
    assert {r["shard"]: r["cnt"] for r in reshard_split(saved, 5).collect()} == \
        {0: 3, 1: 4, 2: 5, 3: 0, 4: 0}


# Change events made up for the test, shaped like the envelope the change feed carries.
def _event(seq, op, before, after, snapshot=False):
    def img(x):
        return "null" if x is None else \
            '{"id":"%s","name":%s}' % (x[0], "null" if x[1] is None else '"%s"' % x[1])
    src = ('{"db":"ops","table":"t1","file":"binlog.000001","pos":%d,"row":0,"snapshot":"%s"}'
           % (4 if snapshot else 100 + seq, "true" if snapshot else "false"))
    return '{"before":%s,"after":%s,"source":%s,"op":"%s","ts_ms":1}' % (img(before), img(after),
                                                                          src, op)


def test_change_feed_current_table_and_counts(spark):
    events = [_event(1, "r", None, ("1", "a"), True), _event(2, "r", None, ("2", "a"), True),
              _event(3, "c", None, ("3", "b")), _event(4, "u", ("2", "a"), ("2", "b")),
              _event(5, "d", ("1", "a"), None), _event(6, "c", None, ("4", None)),
              _event(7, "u", ("3", "b"), ("3", "b")), _event(8, "c", None, ("1", "c")),
              _event(8, "c", None, ("1", "c")), None, '{"op":"x"}', "not json"]
    feed = spark.createDataFrame([(i, e) for i, e in enumerate(events)],
                                 "feed_offset bigint, value string")
    changes = cdc.change_rows(cdc.decode_events(feed))
    assert changes.count() == 8
    current = {r["id"]: r["name"] for r in cdc.current_table(changes).collect()}
    assert current == {"1": "c", "2": "b", "3": "b", "4": None}
    counts = {r["name"]: r["cnts"] for r in cdc.group_count(cdc.current_table(changes)).collect()}
    assert counts == {"b": 2, "c": 1, None: 1}
    log = cdc.group_count_changelog(changes).collect()
    final = {}
    for r in sorted(log, key=lambda r: (r["file"], r["pos"], r["row"])):
        final[r["name"]] = r["cnts"]
    assert {k: v for k, v in final.items() if v} == counts
    assert final["a"] == 0


def test_text_scan_numbers_lines_across_splits(spark, tmp_path):
    from tidewater.sources.text import text_scan
    # Lines made up for the test, with the awkward characters a real file may hold.
    lines = ["first", "", "  two spaces", "tab\there", "carriage\r", "last line"] * 400
    path = tmp_path / "notes.txt"
    path.write_bytes("\n".join(lines).encode("utf-8"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = text_scan(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = sorted((r["line_no"], r["value"]) for r in rows)
    assert got == [(i + 1, v) for i, v in enumerate(lines)]


def test_user_function_folds(spark):
    from tidewater.operators.reduce import reduce_by_key, running_reduce
    rows = [(i, f"s{i % 3}", (i * 13) % 17) for i in range(1, 80)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int").repartition(5)
    got = {r["id"]: r["reduced"] for r in reduce_by_key(df, ["id"], "vc", max).collect()}
    assert got == {k: max(v for _, kk, v in rows if kk == k) for k in ("s0", "s1", "s2")}
    running = {r["seq"]: r["running"] for r in
               running_reduce(df, ["id"], "vc", "seq", lambda a, b: a + b, rows_per_block=6).collect()}
    assert running == {s: sum(v for ss, kk, v in rows if kk == k and ss <= s) for s, k, _ in rows}


def test_line_stream_reads_new_files(spark, tmp_path):
    from tidewater.sources.text import line_stream
    from tidewater.streaming.runtime import run_available
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"rain sun rain\nsun rain fog")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        run_available(line_stream(spark, str(folder)).writeStream.format("parquet")
                      .option("path", out).option("checkpointLocation", ck))

    run()
    (folder / "b.txt").write_bytes(b"fog\r\n")
    run()
    assert sorted(r["value"] for r in spark.read.parquet(out).collect()) == \
        ["fog\r", "rain sun rain", "sun rain fog"]


def test_generated_readings_are_repeatable(spark):
    from tidewater.sources.generator import sensor_generate
    a = sensor_generate(spark, 1000, 1_772_409_600_000).collect()
    b = sensor_generate(spark, 1000, 1_772_409_600_000).repartition(7).collect()
    assert sorted(a) == sorted(b)
    assert {r["id"] for r in a} == {str(i) for i in range(1000)}
    assert all(0 <= r["vc"] <= 99 for r in a)
    assert sorted(r["ts"] for r in a)[:2] == [1_772_409_600_000, 1_772_409_600_100]


def test_routing_puts_each_partition_value_in_its_partition(spark):
    from tidewater.operators.partitioning import one_writer_per, route_to_partition
    df = spark.createDataFrame([(i, f"gauge-{i % 13}") for i in range(300)], "seq bigint, id string")
    routed = route_to_partition(df, 4).withColumn("pid", F.spark_partition_id())
    assert routed.where("pid != partition").count() == 0
    per = one_writer_per(df, "id").withColumn("pid", F.spark_partition_id())
    assert per.groupBy("id").agg(F.count_distinct("pid").alias("n")).where("n > 1").count() == 0


def test_snapshot_rows_come_first(spark):
    table = spark.createDataFrame([("1", "a"), ("2", None)], "id string, name string")
    snap = cdc.snapshot_as_changes(table)
    later = spark.createDataFrame(
        [("u", "1", ("1", "a"), ("1", "b"), "binlog.000001", 10, 0, False, 5)],
        "op string, id string, before struct<id:string,name:string>, "
        "after struct<id:string,name:string>, file string, pos bigint, row int, "
        "is_snapshot boolean, ts_ms bigint")
    current = {r["id"]: r["name"] for r in cdc.current_table(snap.unionByName(later)).collect()}
    assert current == {"1": "b", "2": None}


def test_event_time_units(spark):
    from tidewater.functions.time import event_time
    row = spark.range(1).select(event_time(F.lit(1_704_067_200), "s").alias("s"),
                                event_time(F.lit(1_704_067_200_007), "ms").alias("ms")).first()
    assert str(row["s"]) == "2024-01-01 00:00:00" and str(row["ms"]) == "2024-01-01 00:00:00.007000"


def test_hour_bucket_ignores_session_zone(spark):
    import datetime

    from tidewater.streaming.sinks import sensor_text_lines
    instant = datetime.datetime(2024, 1, 1, 0, 0, 7, tzinfo=datetime.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant, "s1", 1, 2)], "arrived_at timestamp, id string, ts bigint, vc int")
            assert sensor_text_lines(df).first()["bucket"] == "2024-01-01 08", zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_user_fold_sends_one_partial_per_partition_for_a_hot_key(spark):
    from tidewater.operators.reduce import partial_reduce, reduce_by_key
    # A third of the rows share one key, spread over 6 partitions.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i}", i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int").repartition(6)
    folded = reduce_by_key(df, ["id"], "vc", lambda a, b: a + b)
    partials = folded._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in partials
    got = {r["id"]: r["reduced"] for r in folded.collect()}
    assert got["hot"] == sum(v for _, k, v in rows if k == "hot")
    partials = partial_reduce(df, ["id"], "vc", lambda a, b: a + b)
    assert partials.where("id = 'hot'").count() <= df.rdd.getNumPartitions()


def test_rows_are_dealt_to_more_tasks_than_the_session_sets_when_there_are_many(spark):
    from tidewater.operators.prefix import ROWS_PER_TASK, spread
    rows = spark.range(100).withColumnRenamed("id", "k")
    assert spread(rows, 100, ["k"]) is rows
    assert spread(rows, 20 * ROWS_PER_TASK, ["k"]).rdd.getNumPartitions() == 20
