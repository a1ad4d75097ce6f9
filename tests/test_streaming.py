"""Streaming jobs across several micro-batches equal their batch definitions."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidewater.schemas import READINGS
from tidewater.streaming import sinks
from tidewater.streaming.ingest import land_feed, landed
from tidewater.streaming.keyed_table import KeyedTable
from tidewater.streaming.runtime import run_available
from tidewater.streaming.seen import SeenIds
from tidewater.streaming.sessions import session_firings, session_triggers

BASE = pd.Timestamp("2026-03-02 00:00:00", tz="UTC")


def _write_files(folder, chunks, start=0):
    """One parquet file per chunk of made-up (seq, id, ts, vc) readings, with increasing
    mtimes so the file source takes them in order."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([("seq", pa.int64()), ("batch_id", pa.int64()),
                              ("arrived_at", pa.timestamp("us", tz="UTC")), ("id", pa.string()),
                              ("ts", pa.int64()), ("vc", pa.int32())])
    for i, rows in enumerate(chunks, start):
        table = pa.Table.from_pylist(
            [{"seq": s, "batch_id": i, "arrived_at": BASE + pd.Timedelta(seconds=s),
              "id": k, "ts": t, "vc": v} for s, k, t, v in rows], schema=arrow_schema)
        path = os.path.join(folder, f"readings-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _stream(spark, folder):
    return (spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "readings-*.parquet").parquet(folder))


# Disorder across micro-batches; levels are powers of two so sums show the kept rows.
F5 = [(1, "s1", 1_000, 1), (2, "s1", 12_000, 2), (3, "s1", 3_000, 4), (4, "s1", 14_000, 8),
      (5, "s1", 9_000, 16), (6, "s2", 15_000, 32), (7, "s1", 8_000, 64), (8, "s1", 11_000, 128)]


def _panes(rows):
    return {(r["id"], r["window_start"]): (r["cnt"], r["total"]) for r in rows}


def test_landing_drops_copies_across_batches_and_resumes(spark, tmp_path):
    rows = [(i, "s1", i * 1000, i) for i in range(1, 7)]
    src = str(tmp_path / "src")
    # seq 3 is delivered twice, the copy in the next file, as a resent batch would be.
    _write_files(src, [rows[:3], [rows[2]] + rows[3:5]])
    outputs = {str(tmp_path / "landed"): lambda df: df.where(F.col("vc") % 2 == 1),
               str(tmp_path / "quarantine"): lambda df: df.where(F.col("vc") % 2 == 0)}
    land_feed(_stream(spark, src), outputs, str(tmp_path / "ck"), str(tmp_path / "seen"))
    _write_files(src, [rows[5:]], start=2)
    land_feed(_stream(spark, src), outputs, str(tmp_path / "ck"), str(tmp_path / "seen"))
    kept = sorted(r["seq"] for r in landed(spark, str(tmp_path / "landed")).collect())
    quarantined = sorted(r["seq"] for r in landed(spark, str(tmp_path / "quarantine")).collect())
    assert kept == [1, 3, 5] and quarantined == [2, 4, 6]


def _fired(spark, tmp_path, chunks, **options):
    """Firings of session triggers over made-up readings, one micro-batch for each chunk."""
    src = str(tmp_path / "src")
    _write_files(src, chunks)
    stream = _stream(spark, src).select("seq", "arrived_at", "id", "ts", "vc")
    session_triggers(stream, str(tmp_path / "out"), str(tmp_path / "ck"), 10_000, 5, **options)
    return sorted((r["id"], r["kind"], r["firing"], r["session_start"], r["session_end"], r["cnt"], r["total"])
                  for r in session_firings(spark, str(tmp_path / "out")).collect())


def test_session_trigger_merges_pending_counts(spark, tmp_path):
    # Two sessions grow apart, then one reading bridges them: counts 2 + 2 + 1 fire at 5.
    rows = [(1, "a", 0, 1), (2, "a", 20_000, 2), (3, "a", 2_000, 4), (4, "a", 22_000, 8),
            (5, "a", 10_000, 16), (6, "a", 11_000, 32)]
    assert _fired(spark, tmp_path, [rows[:3], rows[3:]]) == [
        ("a", "early", 1, 0, 32_000, 5, 31), ("a", "final", 2, 0, 32_000, 6, 63)]


def test_session_trigger_adds_pending_counts_on_merge(spark, tmp_path):
    # Sessions of 3 and 3 hold 6 pending readings once the seventh bridges them: 7 fire together.
    rows = [(1, "a", 0, 1), (2, "a", 1_000, 1), (3, "a", 2_000, 1), (4, "a", 20_000, 1),
            (5, "a", 21_000, 1), (6, "a", 22_000, 1), (7, "a", 11_000, 1)]
    assert [(x[1], x[5]) for x in _fired(spark, tmp_path, [rows[:4], rows[4:]])] == [("early", 7), ("final", 7)]


def test_sessions_keep_readings_that_arrive_far_behind(spark, tmp_path):
    now, hour = int(BASE.timestamp() * 1000), 3_600_000
    current = [(i, "b", now + i * 1000, 1) for i in range(1, 4)]
    # A backlog of one sensor, an hour old on arrival, in three batches and in no order.
    backlog = [(3 + i, "a", now - hour + 4000 * ((i * 4) % 9), 1) for i in range(1, 10)]
    got = _fired(spark, tmp_path, [current + backlog[:3], backlog[3:6], backlog[6:]])
    # The sixth reading joins sessions with five pending readings in all.
    assert got == [("a", "early", 1, now - hour + 8_000, now - hour + 42_000, 6, 6), ("a", "final", 2, now - hour, now - hour + 42_000, 9, 9),
                   ("b", "final", 1, now + 1000, now + 13_000, 3, 3)]


def test_sessions_close_by_event_time_and_wrong_clocks_close_nothing(spark, tmp_path):
    now = int(BASE.timestamp() * 1000)
    chunks = [[(1, "a", now - 60_000, 1)], [(2, "wild", now + 10 ** 12, 1), (3, "a", now - 55_000, 1)], [(4, "b", now, 1)],
              [(5, "b", now + 5_000, 1)]]
    got = _fired(spark, tmp_path, chunks, close_after_ms=40_000)
    assert [x for x in got if x[0] == "a"] == [("a", "final", 1, now - 60_000, now - 45_000, 2, 2)]
    assert session_firings(spark, str(tmp_path / "out"), include_open=False).count() == 1


def test_keyed_table_merges_runs_and_writes_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / "table")
    table = KeyedTable(root, "k string, n bigint", ["k"], {"n": "sum(n)"})
    want = {}
    for batch in range(19):
        rows = [(k, batch + 1) for k in ("a", None, f"k{batch}")]
        for _ in range(1 + (batch in (3, 15))):  # replayed batches count once
            table.put(spark.createDataFrame(rows, "k string, n long"), batch)
        assert {r["k"]: r["n"] for r in table.read(spark, batch).collect()} == want
        for k, n in rows:
            want[k] = want.get(k, 0) + n
    assert {r["k"]: r["n"] for r in table.read(spark).collect()} == want
    some = spark.createDataFrame([("a",), (None,), ("new",)], "k string")
    assert {r["k"]: r["n"] for r in table.read(spark, touching=some).collect()} == {"a": 190, None: 190}
    assert len([n for n in os.listdir(root) if n.startswith("run=")]) == 5  # 0-8, 8-16 and three more
    table.put(spark.createDataFrame([("a", 1)], "k string, n long"), 19)
    assert len([n for n in os.listdir(f"{root}/run=19-20") if n.startswith("__bucket")]) == 1


def test_seen_ids_take_little_room(spark, tmp_path):
    seen = SeenIds(str(tmp_path / "seen"), "seq")
    ids = spark.range(-5, 100_000).withColumnRenamed("id", "seq")
    assert seen.new(ids, 0).count() == 100_005
    again = ids.where("seq % 1000 = 7").unionByName(spark.createDataFrame([(200_000,), (200_000,), (None,), (None,)], "seq long"))
    assert sorted(r["seq"] or 0 for r in seen.new(again, 1).collect()) == [0, 0, 200_000]
    # One interval for each range of 65,536 ids and each gap, not one row for each id.
    assert sorted((r["first"], r["last"]) for r in seen.table.read(spark, 1).collect()) == [(-5, -1), (0, 65_535), (65_536, 99_999)]


def test_many_far_apart_ids_are_not_gathered_in_one_task(spark, tmp_path):
    seen = SeenIds(str(tmp_path / "seen"), "seq")
    seen.table.buckets = 1
    ids = spark.range(200_000).selectExpr("id * 3000000 AS seq")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        assert seen.new(ids.unionAll(ids), 0).count() == 200_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert seen.table.read(spark, 1).where("first = last").count() == 200_000
    assert len(list((tmp_path / "seen" / "run=0-1" / "__bucket=0").glob("part-*.parquet"))) > 1


def test_large_micro_batches_are_cut_into_many_partitions(spark, tmp_path):
    from tidewater.streaming.runtime import run_each
    _write_files(str(tmp_path / "src"), [[(1, "a", 0, 1)]])
    cut = []
    run_each(_stream(spark, str(tmp_path / "src")), lambda df, _: cut.append(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
             str(tmp_path / "ck"))
    assert cut == [8 * spark.sparkContext.defaultParallelism]


def test_partitions_follow_the_size_of_a_micro_batch(spark):
    from tidewater.streaming.runtime import in_shares
    name, cut = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(name)
    work = in_shares(lambda df, _: cut.append(int(df.sparkSession.conf.get(name))))
    for splits in (1, 4, 50):
        work(spark.range(0, 100, 1, splits), 0)
    assert cut == [32, 128, 200]
    assert spark.conf.get(name) == before


def test_a_whole_keyed_table_is_merged_by_as_many_tasks_as_its_size_needs(spark, tmp_path, monkeypatch):
    from tidewater.operators import prefix
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 10)
    table = KeyedTable(str(tmp_path / "table"), "k bigint, n bigint", ["k"], {"n": "sum(n)"})
    for batch in range(2):
        table.put(spark.range(150).selectExpr("id AS k", "1L AS n"), batch)
    merged = table.read(spark)
    assert merged.rdd.getNumPartitions() == 30
    assert merged.where("n = 2").count() == 150


def test_stored_windows_are_joined_by_as_many_tasks_as_their_number_needs(spark, monkeypatch):
    from tidewater.operators import prefix
    from tidewater.plans.streams import _by_pane
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 10)
    panes = spark.range(300).selectExpr("string(id) AS id", "0L AS window_start", "10L AS window_end")
    assert _by_pane(panes).rdd.getNumPartitions() == 30


def test_records_without_an_id_are_kept_in_the_same_pass(spark, tmp_path):
    seen = SeenIds(str(tmp_path / "seen"), "seq")
    rows = spark.range(100).selectExpr("if(id % 2 = 0, null, id % 10) AS seq")
    new = seen.new(rows, 0)
    assert sorted(r["seq"] or 0 for r in new.collect()) == [0] * 50 + [1, 3, 5, 7, 9]
    assert new._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_lines_that_fit_into_one_part_are_not_sorted(spark):
    lines = spark.createDataFrame([("h1", "a" * 9), ("h1", "b" * 9), ("h2", "c" * 9)], "bucket string, value string")
    one = sinks._sized_parts(lines, 30, ["bucket"])
    assert "Window" not in one._jdf.queryExecution().optimizedPlan().toString()
    assert {r["part"] for r in one.collect()} == {0}
    two = sinks._sized_parts(lines, 19, ["bucket"])
    assert sorted((r["bucket"], r["part"]) for r in two.collect()) == [("h1", 0), ("h1", 1), ("h2", 0)]


def test_records_far_behind_land_and_copies_sent_again_do_not(spark, tmp_path):
    from datetime import datetime, timedelta

    from tidewater.sources.tables import read_table_stream
    from tidewater.streaming.ingest import land_feed, landed
    noon = datetime(2026, 3, 2, 12)
    parts = [[(1, noon), (2, noon)], [(3, noon + timedelta(hours=2))],
             [(4, noon - timedelta(minutes=30)), (1, noon + timedelta(days=1))]]
    for i, part in enumerate(parts):  # a table stored as a folder of part files
        rows = [(seq, 0, at, "a", 0, 1) for seq, at in part]
        spark.createDataFrame(rows, "seq long, batch_id long, arrived_at timestamp, id string, ts long, vc int") \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "src" / "readings.parquet"))
    out = str(tmp_path / "out")
    land_feed(read_table_stream(spark, str(tmp_path / "src"), "readings", max_files_per_trigger=1),
              {out: lambda df: df}, str(tmp_path / "ck"), str(tmp_path / "seen"))
    assert sorted(r["seq"] for r in landed(spark, out).collect()) == [1, 2, 3, 4]


def test_cdc_stream_across_batches(spark, tmp_path):
    from test_semantics import _event

    from tidewater.streaming.cdc import cdc_pipeline, change_table, changelog, current_rows, group_counts
    batches = [
        [_event(1, "r", None, ("1", "a"), True), _event(2, "r", None, ("2", "a"), True)],
        [_event(3, "u", ("1", "a"), ("1", "b")), _event(4, "d", ("2", "a"), None), "not json"],
        # The update of id 1 is resent after later changes; it must not undo them.
        [_event(5, "c", None, ("2", "c")), _event(3, "u", ("1", "a"), ("1", "b")),
         _event(6, "u", ("1", "b"), ("1", "c"))],
    ]
    src = str(tmp_path / "src")
    os.makedirs(src)
    offset = 0
    for i, values in enumerate(batches):
        rows = []
        for v in values:
            rows.append({"feed_offset": offset, "value": v})
            offset += 1
        path = os.path.join(src, f"change_feed-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema(
            [("feed_offset", pa.int64()), ("value", pa.string())])), path)
        os.utime(path, (2_000_000 + i, 2_000_000 + i))
    stream = (spark.readStream.schema("feed_offset bigint, value string")
              .option("maxFilesPerTrigger", 1).parquet(src))
    root = str(tmp_path / "cdc")
    cdc_pipeline(stream, root, str(tmp_path / "ck"))
    assert {r["id"]: r["name"] for r in current_rows(spark, root).collect()} == {"1": "c", "2": "c"}
    assert {r["name"]: r["cnts"] for r in group_counts(spark, root).collect()} == {"c": 2}
    assert change_table(spark, root).count() == 6
    kinds = {(r["batch_id"], r["name"]): (r["cnts"], r["kind"]) for r in changelog(spark, root).collect()}
    assert kinds[(0, "a")] == (2, "insert")
    assert kinds[(1, "a")] == (0, "delete") and kinds[(1, "b")] == (1, "insert")
    assert kinds[(2, "b")] == (0, "delete") and kinds[(2, "c")] == (2, "insert")


def test_hourly_sink_restart_and_compaction(spark, tmp_path):
    from tidewater.streaming import sinks
    rows = [(i, f"s{i % 2}", i * 1000, i) for i in range(1, 41)]
    src = str(tmp_path / "src")
    _write_files(src, [rows[:15]])
    files, ck = str(tmp_path / "files"), str(tmp_path / "ck")

    def run():
        stream = _stream(spark, src).withWatermark("arrived_at", "10 minutes") \
            .dropDuplicatesWithinWatermark(["seq"])
        sinks.hourly_file_sink(sinks.sensor_text_lines(stream), files, ck)

    run()
    _write_files(src, [rows[10:]], start=1)  # seq 11-15 are sent again after the restart
    run()
    lines = sinks.read_hourly_files(spark, files).collect()
    assert len(lines) == 40
    assert {r["bucket"] for r in lines} == {"2026-03-02 08"}
    assert "WaterSensor{id='s1', ts=1000, vc=1}" in {r["value"] for r in lines}
    dst = tmp_path / "compacted"

    def roll(open_from=None):
        return sinks.roll_parts(spark, sinks.read_hourly_files(spark, files), str(dst), open_from, max_bytes=300)

    assert roll().count() == 0 and not (dst / "2026-03-02 08").exists()  # the newest hour may still grow
    plan = roll("2026-03-02 09")
    parts = sorted(p.name for p in (dst / "2026-03-02 08").iterdir() if not p.name.startswith("."))
    assert parts and all(p.startswith("part-") and p.endswith(".log") for p in parts)
    written = [(dst / "2026-03-02 08" / p).read_bytes() for p in parts]
    assert sum(len(b.splitlines()) for b in written) == 40
    assert all(len(b) <= 300 for b in written)
    assert plan.agg(F.sum("bytes")).first()[0] == sum(len(b) for b in written)
    assert roll("2026-03-02 09").count() == plan.count()
    assert written == [(dst / "2026-03-02 08" / p).read_bytes() for p in parts]


def test_hourly_files_are_written_without_sorting_a_tasks_lines(spark, tmp_path, monkeypatch):
    from tidewater.streaming import sinks
    _write_files(str(tmp_path / "src"), [[(1, "a", 0, 1)]])
    name, open_files = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)
    monkeypatch.setattr(sinks, "run_available", lambda writer: open_files.append(int(spark.conf.get(name))))
    sinks.hourly_file_sink(sinks.sensor_text_lines(_stream(spark, str(tmp_path / "src"))), str(tmp_path / "files"), str(tmp_path / "ck"))
    assert open_files == [sinks.OPEN_FILES] and spark.conf.get(name) == before


def test_compacted_parts_are_bounded_by_age(spark, tmp_path):
    from tidewater.streaming import sinks
    lines = [("h1", f"line {i}", (BASE + pd.Timedelta(minutes=i)).to_pydatetime()) for i in range(60)] + [("h2", "open", BASE.to_pydatetime())]
    table = spark.createDataFrame(lines, "bucket string, value string, written_at timestamp")
    plan = sinks.roll_parts(spark, table, str(tmp_path / "out"), max_age_s=1200)
    assert {r["bucket"] for r in plan.collect()} == {"h1"}
    parts = [(tmp_path / "out" / "h1" / f"part-{r['part']}.log").read_text().split() for r in plan.collect()]
    assert sorted(sorted(map(int, p[1::2])) for p in parts) == [list(range(a, a + 20)) for a in (0, 20, 40)]


def test_hourly_log_sink_names_parts_and_survives_replays(spark, tmp_path):
    from tidewater.streaming import sinks
    rows = [(i, f"s{i % 2}", i * 1000, i) for i in range(1, 31)]
    src = str(tmp_path / "src")
    _write_files(src, [rows[:12], rows[12:]])
    out, ck = str(tmp_path / "logs"), str(tmp_path / "ck")
    lines = sinks.sensor_text_lines(_stream(spark, src))
    sinks.hourly_log_sink(lines, out, ck, max_bytes=400)
    names = sorted(p.name for p in (tmp_path / "logs" / "2026-03-02 08").iterdir()
                   if not p.name.startswith("."))
    assert names and all(n.startswith("part-") and n.endswith(".log") for n in names)
    assert all((tmp_path / "logs" / "2026-03-02 08" / n).stat().st_size <= 400 for n in names)
    # Replaying every batch (a fresh checkpoint over the same input) adds nothing visible.
    sinks.hourly_log_sink(sinks.sensor_text_lines(_stream(spark, src)), out, str(tmp_path / "ck2"),
                          max_bytes=400)
    got = sinks.read_hourly_logs(spark, out).collect()
    assert len(got) == 30 and {r["bucket"] for r in got} == {"2026-03-02 08"}
    assert sorted(r["value"] for r in got)[0] == "WaterSensor{id='s0', ts=10000, vc=10}"


def test_stream_state_partitions_follow_the_cluster_not_the_session(spark, tmp_path):
    src = str(tmp_path / "src")
    _write_files(src, [[(1, "s1", 1000, 1), (2, "s1", 2000, 2)]])
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        query = run_available(_stream(spark, src).dropDuplicates(["seq"]).writeStream.format("parquet")
                              .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ck")))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "37"
        used = query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        assert used == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
