"""Catalogue tables with the statistics that query planning uses."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

STATISTICS = ("table_name string, column_name string, row_count long, null_count long, distinct_count long, "
              "min_number double, max_number double, max_length long")


def load_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str) -> None:
    """Store each table in the catalogue under ``database``, its files below ``location``, and analyse all its columns.

    A table of that name is replaced with its statistics. Column statistics are
    gathered in one pass over each table, distinct counts by sketches.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, df in tables.items():
        df.write.mode("overwrite").option("path", f"{location}/{name}").saveAsTable(f"`{database}`.`{name}`")
        spark.sql(f"ANALYZE TABLE `{database}`.`{name}` COMPUTE STATISTICS FOR ALL COLUMNS")


def table_statistics(spark: SparkSession, tables: list[str], database: str) -> DataFrame:
    """What the catalogue holds about each column of the tables; only the catalogue is read.

    Numbers have a least and a greatest value, texts a greatest length; what
    doesn't apply or isn't known is null.
    """
    rows = []
    for name in tables:
        table = f"`{database}`.`{name}`"
        size = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Statistics'").first().data_type
        count = int(re.search(r"(\d+) rows", size)[1])
        for field in spark.table(table).schema.fields:
            known = {r.info_name: None if r.info_value == "NULL" else r.info_value
                     for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table} `{field.name}`").collect()}
            low, high = ((float(v) if isinstance(field.dataType, NumericType) and v is not None else None)
                         for v in (known["min"], known["max"]))
            length = known["max_col_len"] if isinstance(field.dataType, StringType) else None
            rows.append((name, field.name, count, int(known["num_nulls"]), int(known["distinct_count"]), low, high,
                         None if length is None else int(length)))
    return spark.createDataFrame(rows, STATISTICS)
