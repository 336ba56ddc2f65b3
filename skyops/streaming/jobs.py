"""Structured Streaming jobs over file streams of samples, messages and log lines.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: the file source records which files each micro-batch read,
and each sink write is either exactly-once (the file sink) or idempotent per
micro-batch (``foreachBatch`` writing ``batch_id=<n>`` with overwrite). Runs
use the ``availableNow`` trigger: they process what is there and stop, which
suits scheduled runs and tests alike; a continuously running job only changes
the trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from skyops.functions.json import whole_json
from skyops.functions.time import bucket_start, utc_date, utc_text

# ---------------------------------------------------------------- sources and sinks


#: Bytes of files that one micro-batch reads at most.
BATCH_BYTES = 1 << 36


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """A stream over the files that appear below ``path``, oldest first.

    A micro-batch takes files up to ``max_bytes`` in all (one at least), so its
    size suits the cluster however small the files are; None takes all there are.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    return reader.load(path)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to ``path/batch_id=<n>``.

    A retried micro-batch overwrites its own folder, so replays never duplicate.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB and store only its changes with each micro-batch.

    State may then outgrow memory, and a micro-batch costs no more as it grows.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_available(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", path: str | None = None, fmt: str = "parquet") -> None:
    """Run a streaming query over everything available now, then stop.

    With ``sink`` the micro-batches go to ``foreachBatch``; otherwise to the
    exactly-once file sink at ``path``.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(sink) if sink is not None else w.format(fmt).option("path", path)
    w.trigger(availableNow=True).start().awaitTermination()


def read_updates(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`batch_writer`, with their ``batch_id``."""
    with_batch = StructType([*schema.fields]).add("batch_id", "long")
    return spark.read.schema(with_batch).parquet(path)


# ---------------------------------------------------------------- metric streams


def metric_maxima(stream: DataFrame, metric: str, interval_seconds: int, value: str = "average") -> DataFrame:
    """Per resource and bucket, the running maximum of one metric (update mode, no watermark).

    A maximum ignores exact repeats, and without a watermark a row arriving
    any time later still updates its bucket; the state holds one value per
    resource and bucket, not the samples.
    """
    picked = stream.where((F.col("metric_name") == metric) & F.col(value).isNotNull())
    return picked.groupBy("resource_id", bucket_start("ts", interval_seconds).alias("bucket_start")) \
                 .agg(F.max(value).alias("aggregated_value"))


def latest_maxima(updates: DataFrame) -> DataFrame:
    """Final maxima from update-mode output: the largest value written per key."""
    return updates.groupBy("resource_id", "bucket_start").agg(F.max("aggregated_value").alias("aggregated_value"))


def window_mean_updates(path: str, metric: str, size_minutes: int, slide_minutes: int,
                        value: str = "average") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that keeps the means of one metric over sliding windows up to date.

    Samples are kept below ``path/samples`` by UTC day. Each micro-batch works
    out anew just the windows that its samples fall into, from the few days that
    these windows touch, and writes them below ``path/out``. So there is no
    state that grows, and a sample counts however late it comes. Exact repeats
    count once. A retried micro-batch replaces its own files.
    """
    def windows(samples: DataFrame) -> DataFrame:
        return samples.withColumn("w", F.window("ts", f"{size_minutes} minutes", f"{slide_minutes} minutes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        picked = batch.where((F.col("metric_name") == metric) & F.col(value).isNotNull()).withColumn("day", utc_date("ts"))
        schema = StructType([*picked.schema.fields]).add("batch_id", "long")
        picked.write.mode("overwrite").partitionBy("day").parquet(f"{path}/samples/batch_id={batch_id}")
        stored = spark.read.schema(schema).parquet(f"{path}/samples").where(F.col("batch_id") <= batch_id)
        touched = windows(stored.where(F.col("batch_id") == batch_id)).select("resource_id", "w").distinct()
        edges = touched.select(F.explode(F.array(F.col("w.start"), F.col("w.end"))).alias("t")).select(utc_date("t").alias("day"))
        days = [r.day for r in edges.distinct().collect()]
        means = (windows(stored.where(F.col("day").isin(days)).drop("batch_id", "day").dropDuplicates())
                 .join(touched, ["resource_id", "w"], "left_semi")
                 .groupBy("resource_id", "w").agg(F.avg(value).alias("aggregated_value")))
        means.select("resource_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "aggregated_value").write.mode("overwrite").parquet(f"{path}/out/batch_id={batch_id}")

    return write


#: What :func:`window_mean_updates` writes.
WINDOW_SCHEMA = StructType([
    StructField("resource_id", StringType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("aggregated_value", DoubleType())])

_COMPARE = {"<": lambda a, b: a < b, "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}


def fired_alerts(updates: DataFrame, op: str, threshold: float) -> DataFrame:
    """Windows whose final mean -- the one from the latest micro-batch -- crosses ``threshold``."""
    last = updates.groupBy("resource_id", "window_start").agg(
        F.max_by(F.struct("window_end", "aggregated_value"), F.col("batch_id")).alias("_v"))
    final = last.select("resource_id", "window_start", "_v.window_end", "_v.aggregated_value")
    return final.where(_COMPARE[op](F.col("aggregated_value"), F.lit(float(threshold))))


SIGNAL_SCHEMA = StructType([
    StructField("resource_id", StringType()), StructField("signal_time", TimestampType()),
    StructField("signal", StringType()), StructField("value", DoubleType())])
#: What :func:`bucket_means` returns.
MEAN_SCHEMA = StructType([
    StructField("resource_id", StringType()), StructField("start", LongType()), StructField("mean", DoubleType())])
_SIGNAL_STATE = StructType([StructField("quiet_until", LongType())])


def _signals_of_buckets(upper: float, lower: float, quiet_seconds: int, idle_seconds: int):
    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        quiet_until = state.get[0] if state.exists else None
        out = []
        means = pd.concat(batches).sort_values("start")[["start", "mean"]]
        for start, mean in means.itertuples(index=False):
            kind = "scale_out" if mean > upper else "scale_in" if mean < lower else None
            if kind and (quiet_until is None or start >= quiet_until):
                out.append((key[0], pd.Timestamp(start, unit="us", tz="UTC"), kind, mean))
                quiet_until = int(start) + quiet_seconds * 1_000_000
        if quiet_until is not None:
            state.update((quiet_until,))
            state.setTimeoutTimestamp(int(means["start"].iloc[-1]) // 1000 + idle_seconds * 1000)
        if out:
            yield pd.DataFrame(out, columns=SIGNAL_SCHEMA.names)
    return fn


def bucket_means(stream: DataFrame, metric: str = "cpu_percent", size_seconds: int = 300,
                 delay: str = "1 hour", value: str = "average") -> DataFrame:
    """Per resource and bucket, the final mean of distinct samples of one metric (append mode).

    A bucket comes out once the watermark (``delay`` behind the newest sample
    time) passes its end. Repeats are dropped by grouping on the whole sample
    first, which spreads a busy resource over all tasks.
    """
    samples = (stream.withWatermark("ts", delay)
                     .where((F.col("metric_name") == metric) & F.col(value).isNotNull())
                     .withColumn("row_hash", F.xxhash64(*stream.columns)))
    once = samples.groupBy(F.window("ts", f"{size_seconds} seconds").alias("bucket"),
                           "resource_id", value, "row_hash").agg(F.count("*").alias("copies"))
    return (once.groupBy("bucket", "resource_id").agg(F.avg(value).alias("mean"))
                .select("resource_id", F.unix_micros("bucket.start").alias("start"), "mean"))


def scale_signals(means: DataFrame, upper: float = 50.0, lower: float = 20.0, size_seconds: int = 300,
                  cooldown_seconds: int = 60, idle_seconds: int = 3600, delay: str = "1 hour") -> DataFrame:
    """Scale-out and scale-in signals per resource, with a quiet period after each signal.

    ``means`` is a stream over the stored output of :func:`bucket_means`, whose
    buckets arrive in time order. A mean above ``upper`` signals scale-out, below
    ``lower`` scale-in; a bucket starting before the previous signal's bucket end
    plus the cooldown stays quiet. The state keeps one number per resource that
    has signalled. It is dropped once the resource has had no bucket for
    ``idle_seconds``, by a watermark ``delay`` behind the newest bucket; quiet
    periods are over by then, so that changes no signal.
    """
    quiet = size_seconds + cooldown_seconds
    timed = means.withColumn("bucket_time", F.timestamp_micros("start")).withWatermark("bucket_time", delay)
    return timed.groupBy("resource_id").applyInPandasWithState(
        _signals_of_buckets(upper, lower, quiet, max(quiet, idle_seconds)), SIGNAL_SCHEMA, _SIGNAL_STATE,
        "append", GroupStateTimeout.EventTimeTimeout)


# ---------------------------------------------------------------- message streams


def deliver_once(stream: DataFrame, path: str, deliver: Callable[[DataFrame], DataFrame], key: str = "message_id",
                 reject: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Deliver each message that is available now once, however late it or a repeat arrives.

    ``deliver`` turns new messages into output rows, written below
    ``path/out``; ``reject`` picks those to set aside below ``path/rejected``.
    The keys of all messages delivered so far are the stream's state, kept on
    disk and looked up one by one, so a micro-batch doesn't grow with history.
    A retried micro-batch replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # so that a second output doesn't look up all keys again
        deliver(batch).write.mode("overwrite").parquet(f"{path}/out/batch_id={batch_id}")
        if reject:
            reject(batch).write.mode("overwrite").parquet(f"{path}/rejected/batch_id={batch_id}")
        batch.unpersist()

    with state_on_disk(stream.sparkSession):
        run_available(stream.dropDuplicates([key]), f"{path}/checkpoint", write)


def relay_messages(stream: DataFrame, start_after: Column, body: str = "body") -> DataFrame:
    """Messages enqueued after ``start_after``; a JSON array body becomes one message per element.

    Elements are forwarded as compact JSON text with their 0-based index; any
    other body (object, empty, invalid) is forwarded unchanged with a null
    index; an empty array forwards nothing.
    """
    kept = stream.where(F.col("enqueued") > start_after)
    # Read as text, objects keep the order of their keys and 21.0 its fraction.
    texts = F.from_json(body, "array<string>")
    items = F.arrays_zip(F.try_variant_get(whole_json(body), "$", "array<variant>").alias("value"), texts.alias("text"))
    with_items = kept.withColumn("_items", items)
    nested = F.schema_of_variant("_el.value").rlike("^(OBJECT|ARRAY)<")
    arrays = with_items.where(F.col("_items").isNotNull()).select(
        "message_id", "enqueued", F.posexplode("_items").alias("element_index", "_el")).select(
        "message_id", F.col("element_index").cast("int"), "enqueued",
        F.when(nested, F.col("_el.text")).otherwise(F.to_json("_el.value")).alias("payload"))
    others = with_items.where(F.col("_items").isNull()).select(
        "message_id", F.lit(None).cast("int").alias("element_index"), "enqueued", F.col(body).alias("payload"))
    return arrays.unionByName(others)


def _readings(body: str) -> Column:
    """The readings of a JSON body, an object being one and an array one per element; null for any other body."""
    parsed = whole_json(body)
    kind = F.schema_of_variant(parsed)
    return F.when(kind.like("ARRAY<%"), F.try_variant_get(parsed, "$", "array<variant>")).when(
        kind.like("OBJECT<%"), F.array(parsed))


def unreadable_messages(messages: DataFrame, body: str = "body") -> DataFrame:
    """Messages whose body is neither empty nor a JSON object or array."""
    return messages.where((F.trim(body) != "") & _readings(body).isNull())


def telemetry_parts(messages: DataFrame, body: str = "body", ts: str = "enqueued") -> DataFrame:
    """Per device and UTC hour, what these messages add to the temperature figures.

    Readings without a device are left out. Only numbers count as temperatures;
    text that looks like one doesn't.
    """
    read = messages.select(bucket_start(ts, 3600).alias("hour"), F.explode(_readings(body)).alias("_r"))
    number = F.expr("schema_of_variant(try_variant_get(_r, '$.temp', 'variant')) RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)'")
    values = read.select(F.expr("try_variant_get(_r, '$.device', 'string')").alias("device"), "hour",
                         F.when(number, F.expr("try_variant_get(_r, '$.temp', 'double')")).alias("temp"))
    return values.where("device IS NOT NULL").groupBy("device", "hour").agg(
        F.count("*").alias("readings"), F.count("temp").alias("temps"), F.sum("temp").alias("total"),
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))


def device_telemetry(parts: DataFrame) -> DataFrame:
    """Hourly readings and temperatures per device from the parts of all micro-batches."""
    return parts.groupBy("device", "hour").agg(
        F.sum("readings").alias("readings"), F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
        F.try_divide(F.sum("total"), F.sum("temps")).alias("avg_temp"))


def daily_devices(messages: DataFrame, body: str = "body", ts: str = "enqueued") -> DataFrame:
    """Per UTC day, a sketch of the devices with a reading: ``day``, ``devices``. Repeated messages don't matter."""
    device = F.expr("try_variant_get(_r, '$.device', 'string')")
    read = messages.select(utc_date(ts).alias("day"), F.explode(_readings(body)).alias("_r"))
    return read.select("day", device.alias("device")).where("device IS NOT NULL").groupBy("day").agg(
        F.hll_sketch_agg("device", 14).alias("devices"))


def active_devices(daily: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct devices in the last 1, 7 and 28 calendar days, for each day with readings, from the days' sketches.

    Counts are estimates; their standard error is under one per cent. Sketches
    have a fixed size, so the work grows with the number of days only.
    """
    reached = daily.select(F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"), "day", "devices").select(
        F.date_add("day", F.col("age")).alias("day"), "age", "devices")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("devices")))).alias(f"active_{n}d") for n in spans]
    return reached.groupBy("day").agg(F.min("age").alias("age"), *counts).where("age = 0").drop("age")


def route_messages(stream: DataFrame, rules: dict[str, Column], props: str = "properties") -> DataFrame:
    """One row per message and subscription whose filter it passes.

    ``rules`` maps a subscription name to a condition on the message; a
    condition that is null (a missing property) does not pass.
    """
    hits = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in rules.items()]))
    return stream.select("message_id", "enqueued", F.explode(hits).alias("subscription"))


def prop(name: str, props: str = "properties") -> Column:
    """A message property by exact name; null when missing."""
    return F.try_element_at(F.col(props), F.lit(name))


def capture_writer(path: str, interval_seconds: int = 300, ts: str = "enqueued",
                   max_rows: int = 10_000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that archives messages in files per interval of ``ts``, of at most ``max_rows`` rows.

    Each row also gets its interval's start, ``capture_window``. Files lie below
    ``path/batch_id=<n>/capture_slot=<start>``. Intervals are dealt out among
    tasks, and one with more than ``max_rows`` rows goes to as many tasks as it
    needs files. A retried micro-batch replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        start = bucket_start(ts, interval_seconds)
        slots = batch.withColumns({"capture_window": start, "capture_slot": utc_text(start, "yyyyMMddHHmm")})
        busy = slots.groupBy("capture_slot").count().where(F.col("count") > max_rows)
        part = F.pmod(F.xxhash64(*batch.columns[:3]), F.coalesce(F.ceil(F.col("count") / max_rows), F.lit(1)))
        dealt = slots.join(busy, "capture_slot", "left").repartition(tasks, "capture_slot", part).drop("count")
        (dealt.write.mode("overwrite").partitionBy("capture_slot").option("maxRecordsPerFile", max_rows)
              .parquet(f"{path}/batch_id={batch_id}"))

    return write


# ---------------------------------------------------------------- activity alerts


def activity_alerts(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Stream-static join of activity records with alert rules.

    A rule matches on ``category`` and, when its ``status`` is not null, also
    on status; matches are exact. The rules table is static configuration:
    Catalyst broadcasts it when its measured size is under the broadcast
    threshold and otherwise joins on the category equality by sort-merge.
    """
    r = rules.select(F.col("category").alias("_rc"), F.col("status").alias("_rs"), F.col("rule"))
    cond = (F.col("category") == F.col("_rc")) & (F.col("_rs").isNull() | (F.col("status") == F.col("_rs")))
    return records.join(r, cond, "inner").drop("_rc", "_rs")


# ---------------------------------------------------------------- incremental batch ingestion


def finished_since(jobs: DataFrame, last_run: Column, now: Column, end: str = "end_time",
                   status: str = "status") -> DataFrame:
    """Jobs not ``Running`` whose end lies in ``(last_run, now]``."""
    return jobs.where((F.col(status) != "Running") & (F.col(end) > last_run) & (F.col(end) <= now))


def read_mark(spark: SparkSession, path: str, default: str) -> Column:
    """The stored high-water mark as a scalar subquery, or ``default`` before the first run."""
    from pyspark.errors import AnalysisException
    try:
        stored = spark.read.schema("mark timestamp").parquet(path)
    except AnalysisException:
        return F.lit(default).cast("timestamp")
    return F.coalesce(stored.select(F.max("mark")).scalar(), F.lit(default).cast("timestamp"))


def write_mark(spark: SparkSession, path: str, mark: Column) -> None:
    """Store the new high-water mark, replacing the old one."""
    spark.range(1).select(mark.alias("mark")).write.mode("overwrite").parquet(path)
