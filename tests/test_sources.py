"""File sources and strict JSON. All file contents are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from skyops.streaming.jobs import relay_messages

NOW = dt.datetime(2025, 3, 1, 0, 20, tzinfo=dt.timezone.utc)


JSON_TEXTS = {'{"value":[]}': True, '{"value":[]} x': False, "[1] ]": False, "1,2": False, "": False, ' {"a" : "é"} ': True,
              '{"a":1': False, "[]": True, '"text"': True, "{} {}": False}


def test_forwarded_elements_keep_their_text(spark):
    body = '[{"b":21.0, "a":[1, 2.50]}, "x", 3, null]'
    rows = spark.createDataFrame([("m", body), ("n", body + " x")], "message_id string, body string").withColumn("enqueued", F.current_timestamp())
    got = {(r.message_id, r.element_index): r.payload for r in relay_messages(rows, F.timestamp_seconds(F.lit(0))).collect()}
    assert got == {("m", 0): '{"b":21.0,"a":[1,2.5]}', ("m", 1): '"x"', ("m", 2): "3", ("m", 3): "null", ("n", None): body + " x"}
