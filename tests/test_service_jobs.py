"""Jobs over what other services deliver: telemetry, orders, invoices and inventory runs."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from skyops.operators.inventory import run_changes
from skyops.plans import inventory, messages
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (messages.device_telemetry_job, messages.DEVICE_TELEMETRY_SQL),
    (inventory.inventory_changes_job, inventory.INVENTORY_CHANGES_SQL),
    ])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_equal_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def test_telemetry_resumes_and_counts_late_and_repeated_messages_once(spark, tmp_path):
    schema = "message_id string, enqueued timestamp, body string"
    noon = dt.datetime(2025, 3, 1, 12, 10, tzinfo=dt.timezone.utc)
    early = noon - dt.timedelta(hours=30)
    one, two = '{"device": "d", "temp": 10}', '[{"device": "d", "temp": 20.5}, {"device": "d", "temp": "31"}, {"temp": 9}, 4]'
    # Made-up messages; the third batch repeats the first one and brings a late one.
    arrivals = [[("a", noon, one), ("b", noon, ""), ("c", noon, '{"device": "d", "te')], [("e", noon, two)],
                [("a", noon, one), ("f", early, '{"device": "d"}'), ("g", noon, "7")]]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/bus_messages.parquet")
        figures = messages.device_telemetry_job(spark, str(tmp_path), f"{tmp_path}/job")
    got = {r.hour.day: tuple(r)[2:] for r in figures.collect()}
    assert got == {28: (1, None, None, None), 1: (3, 10.0, 20.5, 15.25)}
    assert {r.message_id for r in spark.read.parquet(f"{tmp_path}/job/rejected").collect()} == {"c", "g"}


SHAPE = {"Orderheader": ["OrderDate", "EstimatedDeliveryDate", "OrderNumber"], "CustomDetails": ["Name", "Address"],
         "OrderDetails": ["ItemDescription", "ItemCustomerCode", "TotalAmount", "UnitType"]}


def expected_order(body: str | None) -> tuple | None:
    try:
        root = ET.fromstring(body or "")
    except ET.ParseError:
        return None
    if root.tag != "{urn:example:order}Order" or {g.tag: [e.tag for e in g] for g in root} != SHAPE or len(root) != 3 \
            or [g.tag for g in root] != list(SHAPE):
        return None
    text = {e.tag: e.text or "" for g in root for e in g}
    return tuple(text[n] for n in ("OrderNumber", "OrderDate", "EstimatedDeliveryDate", "ItemCustomerCode",
                                   "TotalAmount", "UnitType"))


def test_orders_equal_a_plain_reading(spark, odd, tmp_path):
    schema = "message_id long, kind string, body string"
    given = [(r.message_id, r.kind, r.body) for r in spark.read.parquet(f"{odd}/received_messages.parquet").collect()]
    good = next(b for _, kind, b in given if kind == "order" and expected_order(b))
    number = expected_order(good)[0]
    # Made-up variants of one order: outer spaces, entities, blank and empty text, line breaks, a wrong case, a tail.
    variants = [f"  {number} ", "a &amp; &lt;b&gt; &#233;", "  ", "", "one\ntwo", "<![CDATA[<x> & y]]>", "a<!-- b -->c"]
    made = [good.replace(number, v) for v in variants]
    made += [good.replace("OrderNumber", "Ordernumber"), good + "tail", good.replace("><", ">\n  <"), None]
    rows = given + [(-i, "order", b) for i, b in enumerate(made, 1)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/received_messages.parquet")
    got = messages.order_intake_job(spark, str(tmp_path)).collect()
    assert sorted(r.message_id for r in got) == sorted(k for k, kind, _ in rows if kind == "order")
    bodies = {k: b for k, kind, b in rows if kind == "order"}
    for r in got:
        values = (r.order_id, r.order_date, r.estimated_delivery_date, r.item_id, r.units, r.unit_type)
        assert (values if r.accepted else None) == expected_order(bodies[r.message_id]), bodies[r.message_id]
        assert (r.client_id, r.process_date is None) == (("1", False) if r.accepted else (None, True))


def test_changes_between_runs(spark):
    def on(day, hour=1):
        return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)

    run, off = ["PowerState/running"], ["StoppedVM"]
    rows = [(on(1), "A", "s", run), (on(1), "b", "s", run), (on(3), "a", "s", run), (on(3, 2), "a", "l", off),
            (on(6), "A", "l", None), (on(6), "b", "s", run)]
    machines = spark.createDataFrame(rows, "run_time timestamp, machine_id string, size string, statuses array<string>")
    assert {(r.run_day.day, *tuple(r)[1:]) for r in run_changes(machines).collect()} == {
        (3, "a", "size", "s", "l"), (3, "a", "power_state", "Running", "Stopped"), (3, "b", "removed", None, None),
        (6, "a", "power_state", "Stopped", None), (6, "b", "added", None, None)}
