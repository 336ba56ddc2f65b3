"""Streaming jobs on hand-worked rows, stopped and resumed between files."""

import datetime as dt

from skyops.streaming import jobs

SAMPLES = "resource_id string, metric_name string, ts timestamp, average double"


def at(hour: int, minute: int, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, 3, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_signals_count_repeats_once_wait_for_late_samples_and_survive_a_restart(spark, tmp_path):
    far = ("other", "cpu_percent", at(0, 0, 2100), 30.0)
    arrivals = [
        [("db", "cpu_percent", at(10, 0), 80.0), ("db", "cpu_percent", at(10, 0), 80.0),
         ("db", "cpu_percent", at(10, 4), 60.0), ("db", "cpu_percent", at(10, 5), 90.0),
         ("db", "cpu_percent", at(10, 10), 85.0), ("db", "memory_percent", at(10, 15), 99.0)],
        # 10:12 comes after 10:20 and takes its bucket's mean under the upper limit.
        [("db", "cpu_percent", at(10, 15), 10.0), ("db", "cpu_percent", at(10, 20), 12.0)],
        [("db", "cpu_percent", at(10, 12), 5.0), ("db", "cpu_percent", at(10, 0), 80.0)],
        [far], [far],
    ]
    schema = spark.createDataFrame([], SAMPLES).schema
    (tmp_path / "in").mkdir()
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, SAMPLES).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        samples = jobs.file_stream(spark, f"{tmp_path}/in/*/*.parquet", schema)
        jobs.run_available(jobs.bucket_means(samples), f"{tmp_path}/progress-means", path=f"{tmp_path}/means")
        means = jobs.file_stream(spark, f"{tmp_path}/means", jobs.MEAN_SCHEMA, max_bytes=None)
        jobs.run_available(jobs.scale_signals(means), f"{tmp_path}/progress", jobs.batch_writer(f"{tmp_path}/out"))
    got = jobs.read_updates(spark, f"{tmp_path}/out", jobs.SIGNAL_SCHEMA).selectExpr(
        "resource_id", "unix_seconds(signal_time) AS s", "signal", "value").collect()
    assert sorted(tuple(r) for r in got) == [
        ("db", int(at(10, 0).timestamp()), "scale_out", 70.0), ("db", int(at(10, 15).timestamp()), "scale_in", 10.0)]


def test_idle_resources_lose_their_state(spark, tmp_path):
    noon, minute = int(at(12, 0).timestamp()) * 1_000_000, 60_000_000
    rounds = [[("a", 0, 90.0), ("b", 0, 10.0), ("a", 5 * minute, 90.0), ("c", 5 * minute, 30.0)],
              [("b", 300 * minute, 10.0), ("b", 305 * minute, 10.0)],
              [("a", 310 * minute, 90.0), ("b", 310 * minute, 10.0)]]
    held = []
    for i, means in enumerate(rounds):
        spark.createDataFrame([(r, noon + t, m) for r, t, m in means], jobs.MEAN_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        stream = jobs.file_stream(spark, f"{tmp_path}/in/*", jobs.MEAN_SCHEMA)
        jobs.run_available(jobs.scale_signals(stream), f"{tmp_path}/checkpoint", jobs.batch_writer(f"{tmp_path}/out"))
        state = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
        held.append(sorted(r.id for r in state.select("key.resource_id").toDF("id").collect()))
    assert held == [["a", "b"], ["b"], ["a", "b"]]  # c never signalled
    signals = jobs.read_updates(spark, f"{tmp_path}/out", jobs.SIGNAL_SCHEMA).selectExpr("resource_id", f"unix_micros(signal_time) - {noon}", "signal")
    assert sorted(tuple(r) for r in signals.collect()) == sorted(
        [("a", 0, "scale_out"), ("b", 0, "scale_in"), ("b", 300 * minute, "scale_in"), ("b", 310 * minute, "scale_in"),
         ("a", 310 * minute, "scale_out")])


def test_late_samples_change_only_the_windows_they_fall_into(spark, tmp_path):
    arrivals = [[("db", "cpu_percent", at(0, 5), 2.0), ("db", "cpu_percent", at(0, 5), 2.0), ("db", "cpu_percent", at(0, 15), 6.0),
                 ("db", "memory_percent", at(0, 5), 99.0), ("db", "cpu_percent", at(0, 6), None)],
                [("db", "cpu_percent", at(9, 0), 1.0)],
                [("db", "cpu_percent", at(0, 5), 2.0), ("db", "cpu_percent", at(0, 0) - dt.timedelta(minutes=5), 4.0)]]
    schema = spark.createDataFrame([], SAMPLES).schema
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, SAMPLES).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        jobs.run_available(jobs.file_stream(spark, f"{tmp_path}/in/*/*.parquet", schema), f"{tmp_path}/checkpoint",
                           jobs.window_mean_updates(str(tmp_path), "cpu_percent", 30, 10))
    updates = jobs.read_updates(spark, f"{tmp_path}/out", jobs.WINDOW_SCHEMA)
    midnight = int(at(0, 0).timestamp())
    last = {(r.s - midnight) // 60: r.v for r in jobs.fired_alerts(updates, "<", 1000).selectExpr(
        "unix_seconds(window_start) s", "aggregated_value v").collect()}
    assert last == {-30: 4.0, -20: 3.0, -10: 4.0, 0: 4.0, 10: 6.0, 520: 1.0, 530: 1.0, 540: 1.0}
    assert updates.where("batch_id = 1").count() == 3  # nothing old is worked out again without a late sample


def test_capture_keeps_files_small_and_goes_on_after_a_stop(spark, tmp_path):
    schema = "message_id string, partition_id int, sequence_number long, enqueued timestamp"
    messages = [[(f"m{i}", 1, i, at(10, 0)) for i in range(70)] + [("n", 2, 1, at(10, 6)), ("n", 2, 1, at(10, 6))],
                [("late", 3, 1, at(10, 4)), ("o", 2, 2, at(10, 10))]]
    for i, rows in enumerate(messages):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        stream = jobs.file_stream(spark, f"{tmp_path}/in/*/*.parquet", spark.createDataFrame([], schema).schema)
        jobs.run_available(stream, f"{tmp_path}/checkpoint", jobs.capture_writer(f"{tmp_path}/out", max_rows=10))
    back = spark.read.parquet(f"{tmp_path}/out")
    got = back.selectExpr("message_id", "partition_id", "sequence_number", "enqueued").collect()
    want = spark.createDataFrame([r for rows in messages for r in rows], schema).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert back.where("unix_seconds(capture_window) % 300 != 0 or enqueued < capture_window").count() == 0
    sizes = [r["count"] for r in back.groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) <= 10 and len(sizes) < 25
