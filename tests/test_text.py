"""Text rules on hand-written values."""

from pyspark.sql import functions as F

from racefold.functions import text as tx
from racefold.operators.components import connected_components


def test_accents_written_as_marks_do_not_matter(spark):
    row = spark.createDataFrame([("São Paulo", "São Paulo")], "a string, b string").select(
        tx.name_key(F.col("a")), tx.name_key(F.col("b")), tx.slugify(F.col("a"))).first()
    assert tuple(row) == ("paulo sao", "paulo sao", "sao-paulo")


def test_numeric_references(spark):
    text = "&#65;&#x42;&#9999999;&#xD800;&#0;&#99999999999;"
    assert spark.range(1).select(tx.decode_entities(F.lit(text))).first()[0] == "AB" + "�" * 4


def test_named_references(spark):
    text = "&rsquo;&copy;&euro;&auml;&nbsp;&lt;&amp;lt;&nosuch;&Aacute;&aacute;&amp;"
    assert spark.range(1).select(tx.decode_entities(F.lit(text))).first()[0] == "’©€ä\u00a0<&lt;&nosuch;Áá&"


def test_long_chains_are_one_component(spark):
    df = spark.createDataFrame([(i, i + 1) for i in range(500)] + [(1000, 1001)], "src long, dst long")
    found = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert found == {**dict.fromkeys(range(501), 0), 1000: 1000, 1001: 1000}
