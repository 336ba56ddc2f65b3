"""Jobs over messages from other services: device telemetry and purchase orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyops.operators import messages as M
from skyops.session import read_table, run_dir
from skyops.streaming import jobs as J

PROCESS_DATE = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def device_telemetry_job(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Hourly temperature figures per device, kept up to date from the message stream.

    Run again with the same ``base`` folder, the job goes on where it stopped.
    Each message counts once, however late it or a repeat arrives; messages with
    an unreadable body are set aside below ``base/rejected``.
    """
    base = base or run_dir(spark, "device_telemetry")
    schema = read_table(spark, tables_dir, "bus_messages").schema
    # A pattern, since a stream reads no plain file and the table may be one file or a folder of them.
    stream = J.file_stream(spark, f"{tables_dir.rstrip('/')}/{{bus_messages}}.parquet", schema)
    J.deliver_once(stream, base, J.telemetry_parts, reject=J.unreadable_messages)
    return J.device_telemetry(spark.read.parquet(f"{base}/out"))


DEVICE_TELEMETRY_SQL = """
WITH m AS (SELECT message_id, any_value(enqueued) AS enqueued, any_value(body) AS body
           FROM bus_messages WHERE json_valid(body) GROUP BY 1),
r AS (SELECT enqueued, unnest(CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
                                                   WHEN 'OBJECT' THEN [body::JSON] END) AS reading FROM m),
t AS (SELECT reading ->> '$.device' AS device, to_timestamp(epoch_us(enqueued) // 3600000000 * 3600) AS hour,
             CASE WHEN json_type(reading, '$.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN CAST(reading ->> '$.temp' AS DOUBLE) END AS temp FROM r)
SELECT device, hour, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM t WHERE device IS NOT NULL GROUP BY 1, 2
"""


def active_devices_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices active in the last day, week and four weeks, for each day, from one stored sketch per day."""
    out = run_dir(spark, "active_devices")
    J.daily_devices(read_table(spark, tables_dir, "bus_messages")).write.parquet(out)
    return J.active_devices(spark.read.schema("day date, devices binary").parquet(out))


ACTIVE_DEVICES_SQL = """
WITH m AS (SELECT CAST(timezone('UTC', enqueued) AS DATE) AS day, body FROM bus_messages WHERE json_valid(body)),
r AS (SELECT day, unnest(CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
                                              WHEN 'OBJECT' THEN [body::JSON] END) AS reading FROM m),
d AS (SELECT DISTINCT day, reading ->> '$.device' AS device FROM r WHERE reading ->> '$.device' IS NOT NULL)
SELECT a.day, count(DISTINCT d.device) FILTER (WHERE d.day = a.day), count(DISTINCT d.device) FILTER (WHERE d.day > a.day - 7),
       count(DISTINCT d.device)
FROM (SELECT DISTINCT day FROM d) a JOIN d ON d.day <= a.day AND d.day > a.day - 28 GROUP BY 1
"""


def order_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in XML purchase orders: validate each, reshape the valid ones, set rejects aside.

    Accepted orders are written as reshaped XML messages below ``mapped`` in the
    run's folder; rejected messages stay whole below ``checked/valid=false``.
    """
    out = run_dir(spark, "order_intake")
    orders = read_table(spark, tables_dir, "received_messages").where("kind = 'order'").select("message_id", "body")
    checked = M.validate_orders(spark, orders, M.ship_schema(spark), f"{out}/checked", key="message_id")
    mapped = M.map_orders(checked, PROCESS_DATE, keep=("message_id", "valid"))
    mapped.where("valid").select("message_id", M.mapped_order_xml().alias("body")).write.parquet(f"{out}/mapped")
    names = {"OrderId": "order_id", "ClientId": "client_id", "ProcessDate": "process_date", "OrderDate": "order_date",
             "EstimatedDeliveryDate": "estimated_delivery_date", "ItemId": "item_id", "Units": "units",
             "UnitType": "unit_type"}
    return mapped.select("message_id", F.col("valid").alias("accepted"),
                         *(F.when(F.col("valid"), F.col(c)).alias(name) for c, name in names.items()))
