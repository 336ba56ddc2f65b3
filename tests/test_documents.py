"""Page links and XML order messages on small hand-built rows, odd ones included."""

import datetime as dt

from skyops.functions.html import link_texts
from skyops.operators import documents as D
from skyops.operators import messages as X
from skyops.plans import documents
from tests.compare import assert_same, duck


def test_link_texts_reads_malformed_markup():
    html = ('<NAV class=x><ul><li><a href="/1">One <b>two</b>\n  three</a>'
            '<li><A>&amp; four</a><li><a>left open<li><a>next</a></ul></NAV>'
            '<a>outside</a><script>var s = "<nav><a>not a link</a></nav>";</script>'
            '<nav><a/><a>  </a></nav>')
    assert link_texts(html) == ["One two three", "& four", "left open", "next", "", ""]
    assert link_texts(None) == []
    assert link_texts("<p>no container</p>") == []
    assert link_texts("<nav><a>cut off") == ["cut off"]


def test_extract_link_titles_matches_brute_force(spark):
    pages = [
        (1, '<html><nav><a href="/a">Alpha</a> <a>Beta\tGamma</a></nav><nav><a>Delta</a></nav></html>'),
        (2, "<p>no navigation</p>"),
        (3, None),
        (4, "<NAV><A HREF=x>Upper</A></NAV>"),
        (5, "<nav><a>unclosed"),
        (6, "<div><a>not in nav</a></div><nav><span><a>deep &lt;b&gt;</a></span></nav>"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, html string")
    got = sorted(tuple(r) for r in D.extract_link_titles(df).collect())
    want = sorted((pid, i, t) for pid, h in pages for i, t in enumerate(link_texts(h)))
    assert got == want
    assert (5, 0, "unclosed") in got and (6, 0, "deep <b>") in got
    assert not [r for r in got if r[0] in (2, 3)]


def test_extract_link_titles_matches_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert assert_same(documents.extract_link_titles(spark, tables), duck(tables), documents.LINK_TITLES_SQL) > 0


def _order(number="7", date="2025-10-01", drop_customer=False):
    header = f"<OrderDate>{date}</OrderDate><EstimatedDeliveryDate>2025-10-08</EstimatedDeliveryDate>"
    if number is not None:
        header += f"<OrderNumber>{number}</OrderNumber>"
    customer = "" if drop_customer else "<CustomDetails><Name>N &amp; M</Name><Address>A</Address></CustomDetails>"
    return (f'<ns0:Order xmlns:ns0="{X.ORDER_NAMESPACE}"><Orderheader>{header}</Orderheader>{customer}'
            "<OrderDetails><ItemDescription>d</ItemDescription><ItemCustomerCode>c-1</ItemCustomerCode>"
            "<TotalAmount>12.50</TotalAmount><UnitType>kg</UnitType></OrderDetails></ns0:Order>")


MESSAGES = [
    (1, _order()),
    (2, _order(number=None)),                       # required element missing
    (3, _order(drop_customer=True)),                # required group missing
    (4, _order()[:60]),                             # truncated
    (5, None),
    (6, _order().replace("ns0:Order", "ns1:Order").replace("xmlns:ns0", "xmlns:ns1")),
    (7, _order().replace(X.ORDER_NAMESPACE, "urn:other")),  # wrong namespace
    (8, _order(number="", date="")),                # present but empty elements are valid strings
    (9, _order().replace("<UnitType>kg</UnitType>", "<UnitType>kg</UnitType><Extra>x</Extra>")),
]


def test_validate_orders_splits_valid_and_rejected(spark, tmp_path):
    df = spark.createDataFrame(MESSAGES, "order_key bigint, body string")
    out = str(tmp_path / "checked")
    checked = X.validate_orders(spark, df, X.ship_schema(spark), out)
    valid = {r.order_key: r.valid for r in checked.collect()}
    assert valid == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False, 8: True, 9: False}
    rejected = {r.order_key: r.body for r in X.rejected_messages(spark, out).collect()}
    assert set(rejected) == {2, 3, 4, 5, 7, 9}
    assert rejected[4] == MESSAGES[3][1]


def test_map_orders_copies_renames_and_stamps(spark, tmp_path):
    df = spark.createDataFrame(MESSAGES, "order_key bigint, body string")
    checked = X.validate_orders(spark, df, X.ship_schema(spark), str(tmp_path / "checked"))
    now = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    mapped = X.map_orders(checked.where("valid"), now)
    assert mapped.columns == X.MAPPED_COLUMNS
    rows = {r.OrderId: r for r in mapped.collect()}
    assert set(rows) == {"7", ""}
    r = rows["7"]
    assert (r.ClientId, r.OrderDate, r.EstimatedDeliveryDate, r.ItemId, r.Units, r.UnitType) == (
        "1", "2025-10-01", "2025-10-08", "c-1", "12.50", "kg")
    assert r.ProcessDate.replace(tzinfo=None) == dt.datetime(2025, 11, 1)
    other = X.map_orders(checked.where("valid"), now, constants={"ClientId": "42"})
    assert {x.ClientId for x in other.collect()} == {"42"}
    xml = mapped.where("OrderId = '7'").select(X.mapped_order_xml().alias("x")).first().x
    assert xml.startswith(f'<ns0:MappedOrder xmlns:ns0="{X.MAPPED_NAMESPACE}">') and xml.endswith("</ns0:MappedOrder>")
    assert "<ItemId>c-1</ItemId>" in xml and "CustomDetails" not in xml and "ItemDescription" not in xml


def test_reconcile_keys_per_pair(spark):
    declared = spark.createDataFrame(
        [("p1", "Env", None), ("p1", "team", "core"), ("p1", "Owner", None), ("p1", "owner", None),
         ("p2", "env", None), ("p3", "x", "d")],
        "doc string, key string, default string")
    supplied = spark.createDataFrame(
        [("p1", "ENV"), ("p1", "extra"), ("p1", "extra"), ("p2", "Env"), ("p4", "lonely")],
        "doc string, key string")
    got = sorted(tuple(r) for r in D.reconcile_keys(declared, supplied, ["doc"]).collect())
    assert got == [("p1", "env", "matched"), ("p1", "extra", "undeclared"), ("p1", "owner", "missing"),
                   ("p2", "env", "matched"), ("p4", "lonely", "undeclared")]
    every = sorted(tuple(r) for r in D.reconcile_keys(declared, supplied, ["doc"], default=None).collect())
    assert ("p1", "team", "missing") in every and ("p3", "x", "missing") in every


def test_reconcile_machine_tags_matches_sql(spark, sf001, odd):
    from skyops.plans import inventory
    for tables in (sf001, odd):
        assert assert_same(inventory.reconcile_keys(spark, tables), duck(tables), inventory.RECONCILE_KEYS_SQL) > 0


def test_audit_json_documents_reports_each_violation(spark):
    # Made-up template documents for the test, with one defect of each kind.
    docs = [(1, "metadata", '{"description": "plain", "dateUpdated": "2025-01-01"}'),
            (2, "metadata", '{"description": "has <b>bold</b>", "dateUpdated": "2030-01-01"}'),
            (3, "metadata", '{"description": "a < b and c > d"}'),
            (4, "parameters", '{"parameters": {"a": {"value": 0}, "b": {"value": ""}, "c": {"reference": {"id": 1}},'
                              ' "d": "x", "e": {"value": null}, "f": {"value": false}}}'),
            (5, "parameters", '{"other": 1}'), (6, "parameters", "null"), (7, "metadata", '{"a": 1'),
            (8, "other", ""), (9, "metadata", None),
            (10, "metadata", '{"description": "<br/>", "dateUpdated": "not a date"}'),
            (11, "other", "{'single': 'quotes'}"), (12, "parameters", '{"parameters": {}}'),
            (13, "metadata", '{"description": "fine", "dateUpdated": "2025-10-14T23:59:59Z"}')]
    df = spark.createDataFrame(docs, "doc_id int, kind string, text string")
    now = dt.datetime(2025, 10, 15, tzinfo=dt.timezone.utc)
    got = sorted(tuple(r) for r in D.audit_json_documents(df, now).collect())
    assert got == sorted([
        (2, "metadata", "html_in_description", "<b>"), (2, "metadata", "update_not_in_past", "2030-01-01"),
        (3, "metadata", "update_not_in_past", None),
        (4, "parameters", "parameter_without_value", "b"), (4, "parameters", "parameter_without_value", "d"),
        (4, "parameters", "parameter_without_value", "e"),
        (5, "parameters", "missing_parameters", None), (6, "parameters", "missing_parameters", None),
        (7, "metadata", "invalid_json", None), (8, "other", "invalid_json", None), (9, "metadata", "invalid_json", None),
        (10, "metadata", "html_in_description", "<br/>"), (10, "metadata", "update_not_in_past", "not a date"),
        (11, "other", "invalid_json", None)])


def test_xml_fields_reads_paths_and_tolerates_broken_messages(spark):
    df = spark.createDataFrame(MESSAGES, "order_key bigint, body string")
    rows = {r.order_key: r for r in X.xml_fields(df).collect()}
    assert rows[1].order_number == "7" and rows[1].item_customer_code == "c-1"
    assert rows[1].order_date == "2025-10-01" and rows[1].estimated_delivery_date == "2025-10-08"
    assert rows[2].order_number == "" and rows[2].order_date == "2025-10-01"
    assert rows[4].order_number is None and rows[5].order_number is None
    assert rows[6].order_number == "7"
