"""Published names, raw payloads and checks counted on the way; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pluvio.operators import payloads
from tests.helpers import rows


def test_members_keep_their_own_type(spark):
    texts = ['{"a": {}, "b": {"value": null}, "c": "{}"}', '{"a": "{}", "b": {"value": 0}, "c": null, "d": "' + "x" * 999 + '"}', "[1]", "no json", None]
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    assert rows(payloads.member_inventory(df)) == [("a", 2, 1, 0, 0), ("b", 2, 0, 1, 0), ("c", 2, 0, 0, 0), ("d", 1, 0, 0, 1)]
