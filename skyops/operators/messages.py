"""XML order messages: validate against the order schema, then reshape.

An integration pipeline receives order messages as XML text, rejects those
that do not conform to the order schema and maps the rest to the shape a
downstream order system expects. Both steps are built-in expressions:
``from_xml`` parses each message under a fixed struct schema and, with
``rowValidationXSDPath``, validates it against the XSD inside the JVM; the
mapping is a projection of struct fields. Every message is handled on its own,
so the work is a narrow map over partitions with no shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ORDER_NAMESPACE = "urn:example:order"
# Root element and namespace of the mapped message.
MAPPED_ROOT = "MappedOrder"
MAPPED_NAMESPACE = "urn:example:mapped-order"

_REJECTED = "_rejected"


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# The parsed message: the root's three groups, every leaf a string.
ORDER_SCHEMA = StructType([
    StructField("Orderheader", _strings("OrderDate", "EstimatedDeliveryDate", "OrderNumber")),
    StructField("CustomDetails", _strings("Name", "Address")),
    StructField("OrderDetails", _strings("ItemDescription", "ItemCustomerCode", "TotalAmount", "UnitType")),
])

MAPPED_COLUMNS = ["OrderId", "ClientId", "ProcessDate", "OrderDate", "EstimatedDeliveryDate",
                  "ItemId", "Units", "UnitType"]


def schema_definition(schema: StructType = ORDER_SCHEMA, root: str = "Order",
                      namespace: str = ORDER_NAMESPACE) -> str:
    """The XML schema of messages with these elements, each once, in order and outside the root's namespace."""
    def element(name: str, kind) -> str:
        if not isinstance(kind, StructType):
            return f'<element name="{name}" type="string"/>'
        inner = "".join(element(f.name, f.dataType) for f in kind.fields)
        return f'<element name="{name}"><complexType><sequence>{inner}</sequence></complexType></element>'

    return (f'<schema xmlns="http://www.w3.org/2001/XMLSchema" targetNamespace="{namespace}">'
            f"{element(root, schema)}</schema>")


def ship_schema(spark: SparkSession, definition: str | None = None) -> str:
    """Send an XML schema to every executor and return the name to validate with."""
    text = definition or schema_definition()
    name = f"orders-{hashlib.sha256(text.encode()).hexdigest()[:16]}.xsd"
    folder = os.path.join(SparkFiles.getRootDirectory(), "schemas")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def parse_orders(messages: DataFrame, xsd: str, body: str = "body", out: str = "order",
                 schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Add the parsed message ``out`` and ``valid``.

    A message is valid when it is well-formed and conforms to the XSD (every
    required element present, in order). ``out`` is null for the others; a
    null body is not valid.
    """
    with_rejects = StructType(schema.fields + [StructField(_REJECTED, StringType())])
    options = {"rowValidationXSDPath": xsd, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _REJECTED,
               "ignoreSurroundingSpaces": "false"}
    parsed = F.col("_parsed")
    ok = parsed.isNotNull() & parsed[_REJECTED].isNull()
    return (messages
            .withColumn("_parsed", F.from_xml(F.col(body), with_rejects, options))
            .withColumn("valid", F.coalesce(ok, F.lit(False)))
            .withColumn(out, F.when(F.col("valid"), F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields])))
            .drop("_parsed"))


def validate_orders(spark: SparkSession, messages: DataFrame, xsd: str, out: str, key: str = "order_key",
                    body: str = "body") -> DataFrame:
    """Split messages into accepted and rejected ones in a single pass.

    Every message is written once below ``out``, partitioned by ``valid``:
    ``valid=true`` holds the parsed orders, ``valid=false`` the rejected
    messages whole, so they can be inspected or replayed. The written table is
    read back, which also cuts the lineage for the steps that follow. Schema
    validation takes much time per message, so deal an input of few, large
    splits out by its key first.
    """
    checked = parse_orders(messages, xsd, body=body)
    (checked.select(key, F.when(~F.col("valid"), F.col(body)).alias("rejected_body"), "order", "valid")
            .write.mode("overwrite").partitionBy("valid").parquet(out))
    return spark.read.parquet(out).withColumn("valid", F.col("valid").cast("boolean"))


def rejected_messages(spark: SparkSession, out: str, key: str = "order_key") -> DataFrame:
    """The rejected messages written by :func:`validate_orders`."""
    return spark.read.parquet(f"{out}/valid=false").select(key, F.col("rejected_body").alias("body"))


def map_orders(orders: DataFrame, now: dt.datetime, order: str = "order",
               constants: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reshape parsed orders to the downstream order shape.

    Copies the order number (as ``OrderId``), both dates, the customer's item
    code (as ``ItemId``), the total (as ``Units``) and the unit type; sets
    ``ClientId`` to a constant (``"1"`` unless ``constants`` says otherwise)
    and stamps ``ProcessDate`` with ``now``. Customer details and the item
    description are dropped. All values stay text except the stamp. Columns
    named in ``keep`` come first, as they are.
    """
    values = {"ClientId": "1", **(constants or {})}
    o = F.col(order)
    stamp = now.astimezone(dt.timezone.utc) if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    return orders.select(
        *keep,
        o["Orderheader"]["OrderNumber"].alias("OrderId"),
        F.lit(values["ClientId"]).alias("ClientId"),
        F.lit(stamp).cast("timestamp").alias("ProcessDate"),
        o["Orderheader"]["OrderDate"].alias("OrderDate"),
        o["Orderheader"]["EstimatedDeliveryDate"].alias("EstimatedDeliveryDate"),
        o["OrderDetails"]["ItemCustomerCode"].alias("ItemId"),
        o["OrderDetails"]["TotalAmount"].alias("Units"),
        o["OrderDetails"]["UnitType"].alias("UnitType"),
    )


def mapped_order_xml(root: str = MAPPED_ROOT, namespace: str = MAPPED_NAMESPACE, prefix: str = "ns0") -> Column:
    """The mapped order rendered as an XML message with a prefixed root.

    ``to_xml`` writes a plain root; the prefixed, namespaced root is swapped in
    as text. The stamp is rendered as ISO 8601 UTC text.
    """
    stamp = F.date_format(F.col("ProcessDate"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    shape = F.struct(
        F.col("OrderId"), F.col("ClientId"),
        F.struct(stamp.alias("ProcessDate"), F.col("OrderDate"), F.col("EstimatedDeliveryDate")).alias("Dates"),
        F.struct(F.col("ItemId"), F.col("Units"), F.col("UnitType")).alias("Details"),
    )
    text = F.to_xml(shape, {"rowTag": root})
    opened = F.regexp_replace(text, f"^<{root}>", f'<{prefix}:{root} xmlns:{prefix}="{namespace}">')
    return F.regexp_replace(opened, f"</{root}>$", f"</{prefix}:{root}>")


# XPath of each order field, from the root whatever its prefix.
ORDER_FIELD_PATHS = {
    "order_number": "/*/Orderheader/OrderNumber",
    "order_date": "/*/Orderheader/OrderDate",
    "estimated_delivery_date": "/*/Orderheader/EstimatedDeliveryDate",
    "item_customer_code": "/*/OrderDetails/ItemCustomerCode",
}


# Joins the XPath values of one message; XML 1.0 text can never contain it.
_UNIT_SEPARATOR = "\u001f"


def xml_fields(messages: DataFrame, paths: dict[str, str] = ORDER_FIELD_PATHS, body: str = "body",
               keep: tuple[str, ...] = ("order_key",)) -> DataFrame:
    """Promote XPath results to columns: one text column per entry of ``paths``.

    A path that selects nothing gives the empty string, as XPath's string
    value does. All paths are evaluated in one XPath ``concat`` joined by a
    character XML text cannot hold, so each message is parsed into a document
    once, then split. Messages that are not well-formed XML give nulls instead
    of failing the job: a cheap streaming parse with no schema marks them
    first, and the XPath runs only for the others.
    """
    well_formed = F.from_xml(F.col(body), f"{_REJECTED} string", {"mode": "PERMISSIVE",
                                                                   "columnNameOfCorruptRecord": _REJECTED})
    ok = F.coalesce(well_formed.isNotNull() & well_formed[_REJECTED].isNull(), F.lit(False))
    names = list(paths)
    joined = "concat(" + f", '{_UNIT_SEPARATOR}', ".join(f"string({paths[n]})" for n in names) + ")"
    if len(names) == 1:
        joined = f"string({paths[names[0]]})"
    values = F.split(F.when(ok, F.xpath_string(F.col(body), F.lit(joined))), _UNIT_SEPARATOR, -1)
    checked = messages.select(*keep, values.alias("_values"))
    return checked.select(*keep, *[F.col("_values")[i].alias(n) for i, n in enumerate(names)])
