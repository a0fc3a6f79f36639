"""Run-level plans: new event ids, the daily run and its written version."""

import random

from pyspark.sql import functions as F
from racefold.sources.tables import read


def test_parsers_do_not_read_all_payloads(spark, base_tiny):
    from racefold.operators import silver
    rows = silver.all_sources_job(spark, base_tiny)
    assert not any("raw_payload" in path for path in rows.inputFiles())
    raw, options, gazetteer = (read(spark, base_tiny, t) for t in ("raw_payload", "attr_option", "place_gazetteer"))
    for source in ("shoprace", "trailpage"):
        alone = silver.parse_source(source, raw, options, gazetteer)
        assert sorted(map(repr, alone.collect())) == sorted(map(repr, rows.filter(F.col("source") == source).collect()))
