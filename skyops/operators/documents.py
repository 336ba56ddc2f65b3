"""Jobs over stored documents: page links, JSON template audits and key reconciliation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from skyops.functions.html import link_texts
from skyops.functions.json import whole_json


def _link_texts_udf(container: str, link: str):
    @pandas_udf(ArrayType(StringType()))
    def texts(html: pd.Series) -> pd.Series:
        return html.map(lambda h: link_texts(h, container, link))
    # Keeps the optimizer from copying the call into a filter it infers from
    # the explode, which would parse every page twice.
    return texts.asNondeterministic()


def extract_link_titles(pages: DataFrame, container: str = "nav", link: str = "a", key: str = "page_id",
                        html: str = "html") -> DataFrame:
    """One row per link text inside a ``container`` element: ``key``, ``link_index`` (0-based), ``title``.

    Pages that cannot hold the container are dropped by a JVM-side text test
    first, so only candidate pages reach the Python parser, in Arrow batches.
    The texts come back as one array per page and are exploded with their
    positions; the job is a narrow map with no shuffle. Pages vary widely in
    size, so on a cluster cap the Arrow batches by bytes as well as rows
    (``spark.sql.execution.arrow.maxBytesPerBatch``, for example 64 MB).
    """
    candidates = pages.where(F.instr(F.lower(F.col(html)), f"<{container.lower()}") > 0)
    texts = candidates.select(F.col(key), _link_texts_udf(container, link)(F.col(html)).alias("_texts"))
    return texts.select(F.col(key), F.posexplode("_texts").alias("link_index", "title")).select(
        key, F.col("link_index").cast("int"), "title")


def reconcile_keys(declared: DataFrame, supplied: DataFrame, pair: list[str], key: str = "key",
                   default: str | None = "default") -> DataFrame:
    """Per document pair: required keys not supplied, supplied keys not declared, and matches.

    ``declared`` holds ``pair`` columns, ``key`` and, unless ``default`` is
    None, a default value; a declared key without a default is required.
    ``supplied`` holds ``pair`` columns and ``key``. Keys compare
    lower-cased. The result has the ``pair`` columns, the lower-cased
    ``key`` and ``status``: ``missing`` (required, not supplied),
    ``undeclared`` (supplied, not declared) or ``matched`` (both). Declared
    keys with a default that are not supplied give no row.

    Both sides are first made distinct per pair and key, then full-outer
    joined on the same columns, so the join reuses the partitioning of the
    two aggregates and a document with many keys spreads over many tasks.
    """
    k = F.lower(F.col(key)).alias("key")
    has_default = F.col(default).isNotNull() if default else F.lit(False)
    d = (declared.select(*pair, k, has_default.alias("_has_default"))
                 .groupBy(*pair, "key").agg(F.max("_has_default").alias("_has_default")))
    s = supplied.select(*pair, k).distinct().withColumn("_supplied", F.lit(True))
    joined = d.withColumn("_declared", F.lit(True)).join(s, [*pair, "key"], "full_outer")
    status = (F.when(F.col("_declared").isNull(), F.lit("undeclared"))
               .when(F.col("_supplied").isNull(), F.when(~F.col("_has_default"), F.lit("missing")))
               .otherwise(F.lit("matched")))
    return joined.select(*pair, "key", status.alias("status")).where(F.col("status").isNotNull())


# A tag of an HTML element: its name, perhaps attributes, and the closing bracket.
HTML_PATTERN = r"</?[A-Za-z][A-Za-z0-9-]*(?:\s[^<>]*)?/?>"


def _defined(json_text, field: str):
    value = F.get_json_object(json_text, f"$.{field}")
    return value.isNotNull() & (value != "")


def audit_json_documents(docs: DataFrame, now, key: str = "doc_id", kind: str = "kind",
                         text: str = "text") -> DataFrame:
    """One row per violation found in template documents: ``key``, ``kind``, ``check``, ``detail``.

    Every document must be valid JSON (``invalid_json``). A ``metadata``
    document must have no HTML element in its ``description``
    (``html_in_description``, detail: the first tag) and a ``dateUpdated``
    strictly before ``now`` (``update_not_in_past``; a missing or unreadable
    date fails too, detail: the text). A ``parameters`` document needs a
    ``parameters`` field (``missing_parameters``) in which each parameter has a
    non-empty ``value`` or ``reference`` (``parameter_without_value``, detail:
    the parameter name). Dates without an offset read in the session time zone.

    Each document is checked on its own in one projection that builds its list
    of violations, then exploded: a narrow map, no shuffle, one scan.
    """
    t = F.col(text)
    valid = whole_json(t).isNotNull()
    is_meta = valid & (F.col(kind) == "metadata")
    is_params = valid & (F.col(kind) == "parameters")
    desc = F.get_json_object(t, "$.description")
    updated_text = F.get_json_object(t, "$.dateUpdated")
    updated = updated_text.try_cast("timestamp")
    params_text = F.get_json_object(t, "$.parameters")
    params = F.from_json(params_text, "map<string,string>")

    def violation(check: str, detail=None):
        return F.struct(F.lit(check).alias("check"), (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))

    singles = F.array(
        F.when(~valid, violation("invalid_json")),
        F.when(is_meta & F.coalesce(desc.rlike(HTML_PATTERN), F.lit(False)),
               violation("html_in_description", F.regexp_extract(desc, r"(?i)(<[a-z][^>]*>?)", 1))),
        F.when(is_meta & ~F.coalesce(updated < F.lit(now).cast("timestamp"), F.lit(False)),
               violation("update_not_in_past", updated_text)),
        F.when(is_params & (params_text.isNull() | params_text.isin("false", "0", "")),
               violation("missing_parameters")),
    )
    per_parameter = F.transform(
        F.filter(F.map_entries(params), lambda e: ~(_defined(e["value"], "value") | _defined(e["value"], "reference"))),
        lambda e: violation("parameter_without_value", e["key"]))
    found = F.concat(F.filter(singles, lambda v: v.isNotNull()),
                     F.when(is_params & params.isNotNull(), per_parameter).otherwise(F.array().cast("array<struct<check:string,detail:string>>")))
    listed = docs.select(key, kind, found.alias("_found"))
    return listed.select(key, kind, F.explode("_found").alias("_v")).select(key, kind, "_v.check", "_v.detail")
