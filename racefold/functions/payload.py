"""JSON payload access through Spark's VARIANT type.

A body is parsed once with ``try_parse_json`` (malformed text gives null, never
an error) and fields are read by path. Type tests use ``schema_of_variant`` so
that "a number", "an object" or "a list" mean what the JSON says, not what a
cast could make of it.

When the variant is a plain named column, the typed readers are written as
one SQL expression (``F.expr``) with the same shape as the column-built one.
Spark parses it in one step on the JVM side, instead of one call per
expression node, which keeps building the large parse plans quick.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAMED = re.compile(r"^Column<'([A-Za-z][A-Za-z0-9_]*)'>$")
_LAMBDA_NAME = re.compile(r"_[0-9]+$")


def _column_name(v: Column) -> str | None:
    """Name of a plain column reference; None for expressions and lambda variables."""
    m = _NAMED.match(repr(v))
    if m is None or _LAMBDA_NAME.search(m.group(1)):
        return None
    return m.group(1)


def _sql_reader(name: str, path: str, body: str) -> Column:
    """SQL twin of ``let(node(v, path), lambda x: body)``; ``body`` reads the node as ``rf_x``."""
    p = path.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"transform(array(try_variant_get(`{name}`, '{p}', 'variant')), rf_x -> {body})[0]")

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Using a large expression several times inside another would copy it into
    the plan once per use; binding it keeps the plan small and the work single.
    """
    return F.transform(F.array(value), body).getItem(0)


def parse(body: Column) -> Column:
    return F.try_parse_json(body)


def node(v: Column, path: str) -> Column:
    """Variant at a path, or null when any level is missing."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON type at a path: OBJECT..., ARRAY..., STRING, BOOLEAN, BIGINT, DECIMAL(p,s), VOID."""
    return F.schema_of_variant(node(v, path))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(kind(v, path).startswith("ARRAY"), F.lit(False))


def text(v: Column, path: str) -> Column:
    """Scalar at a path as text (numbers and booleans rendered), null for objects/lists/null."""
    name = _column_name(v)
    if name is not None:
        return _sql_reader(name, path, (
            "transform(array(schema_of_variant(rf_x)), rf_k -> CASE WHEN NOT (startswith(rf_k, 'OBJECT') "
            "OR startswith(rf_k, 'ARRAY') OR rf_k = 'VOID') THEN try_variant_get(rf_x, '$', 'string') END)[0]"))
    return let(node(v, path), lambda x: let(F.schema_of_variant(x), lambda k: F.when(
        ~(k.startswith("OBJECT") | k.startswith("ARRAY") | (k == "VOID")),
        F.try_variant_get(x, "$", "string"))))


def string(v: Column, path: str) -> Column:
    """Value at a path only when it is a JSON string."""
    name = _column_name(v)
    if name is not None:
        return _sql_reader(name, path,
                           "CASE WHEN schema_of_variant(rf_x) = 'STRING' THEN try_variant_get(rf_x, '$', 'string') END")
    return let(node(v, path), lambda x: F.when(F.schema_of_variant(x) == "STRING",
                                              F.try_variant_get(x, "$", "string")))


def number(v: Column, path: str, dtype: str = "decimal(20,6)") -> Column:
    """Value at a path only when it is a JSON number."""
    name = _column_name(v)
    if name is not None:
        return _sql_reader(name, path, (
            f"CASE WHEN coalesce(schema_of_variant(rf_x) RLIKE '{NUMERIC_TYPES}', false) "
            f"THEN try_variant_get(rf_x, '$', '{dtype}') END"))
    return let(node(v, path), lambda x: F.when(
        F.coalesce(F.schema_of_variant(x).rlike(NUMERIC_TYPES), F.lit(False)),
        F.try_variant_get(x, "$", dtype)))


def boolean(v: Column, path: str) -> Column:
    name = _column_name(v)
    if name is not None:
        return _sql_reader(name, path,
                           "CASE WHEN schema_of_variant(rf_x) = 'BOOLEAN' THEN try_variant_get(rf_x, '$', 'boolean') END")
    return let(node(v, path), lambda x: F.when(F.schema_of_variant(x) == "BOOLEAN",
                                              F.try_variant_get(x, "$", "boolean")))


def integer(v: Column, path: str) -> Column:
    """Value at a path only when it is a JSON integer."""
    name = _column_name(v)
    if name is not None:
        return _sql_reader(name, path, (
            f"CASE WHEN coalesce(schema_of_variant(rf_x) RLIKE '{INTEGER_TYPES}', false) "
            f"THEN try_variant_get(rf_x, '$', 'bigint') END"))
    return let(node(v, path), lambda x: F.when(
        F.coalesce(F.schema_of_variant(x).rlike(INTEGER_TYPES), F.lit(False)),
        F.try_variant_get(x, "$", "bigint")))


def elements(v: Column, path: str) -> Column:
    """Elements of a JSON list at a path as an array of variants; empty when not a list."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.coalesce(arr, F.array().cast("array<variant>"))


def cents(amount: Column) -> Column:
    """Round a decimal amount half up to two decimals."""
    return F.round(amount, 2).cast("decimal(10,2)")


def positive_price(*amounts: Column) -> Column:
    """First amount that is greater than zero, rounded to cents; null when none."""
    picks = [let(a, lambda x: F.when(x > 0, x)) for a in amounts]
    return cents(F.coalesce(*picks))


CATALOGUE_FINAL = "$.item.price_range.minimum_price.final_price.value"
CATALOGUE_REGULAR = "$.item.price_range.minimum_price.regular_price.value"


def catalogue_status(v: Column) -> Column:
    """Catalogue stock flag: exactly OUT_OF_STOCK means sold out, anything else open."""
    return F.when(F.coalesce(string(v, "$.item.stock_status") == "OUT_OF_STOCK", F.lit(False)),
                  F.lit("sold_out")).otherwise(F.lit("open"))


def catalogue_price(v: Column) -> Column:
    """First of final and regular price that is a number above zero (zero means unknown)."""
    return positive_price(number(v, CATALOGUE_FINAL), number(v, CATALOGUE_REGULAR))


# DuckDB twins.
def sql_is_object(body: str) -> str:
    return f"(json_valid({body}) AND json_type({body}) = 'OBJECT')"


def sql_number(body: str, path: str) -> str:
    return (f"CASE WHEN json_type({body}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string({body}, '{path}') AS DECIMAL(20,6)) END")


def sql_catalogue_price(body: str) -> str:
    f = sql_number(body, CATALOGUE_FINAL)
    r = sql_number(body, CATALOGUE_REGULAR)
    return (f"CAST(round(coalesce(CASE WHEN {f} > 0 THEN {f} END, CASE WHEN {r} > 0 THEN {r} END), 2) "
            f"AS DECIMAL(10,2))")


def sql_catalogue_status(body: str) -> str:
    return (f"CASE WHEN json_type({body}, '$.item.stock_status') = 'VARCHAR' "
            f"AND json_extract_string({body}, '$.item.stock_status') = 'OUT_OF_STOCK' "
            f"THEN 'sold_out' ELSE 'open' END")
