"""Row values of single steps of a load. All rows are made up."""

import datetime as dt
import json

import pytest
from racefold.sources.tables import read


def test_landing_a_day_again_replaces_it(spark, tmp_path):
    from racefold.sources import bronze
    schema = "source string, source_event_id string, source_url string, fetched_at timestamp, content_type string, body string"

    def land(*rows):
        df = spark.createDataFrame([("7", e, None, dt.datetime(2026, 7, day, hour), None, body) for e, day, hour, body in rows], schema)
        quarantine = bronze.land_raw_layer(df, str(tmp_path / "layer"))
        stored = bronze.read_raw_layer(spark, str(tmp_path / "layer"))
        return {(r["source"], r["source_event_id"], r["fetch_day"].day, r["body"]) for r in stored.collect()}, quarantine.count()

    assert land(("a", 1, 5, "old"), ("a", 1, 9, "new"), ("a", 2, 1, "next"), ("b", 1, 1, ""), (None, 1, 1, "x"), ("", 1, 1, "x")) == \
        ({("7", "a", 1, "new"), ("7", "a", 2, "next")}, 3)
    assert land(("a", 1, 9, "newer")) == ({("7", "a", 1, "newer"), ("7", "a", 2, "next")}, 0)
