"""Typed access to fields of JSON request bodies through Spark's VARIANT type.

``try_parse_json`` keeps the JSON type of every value, so the validators can
tell a number from numeric text, an explicit ``null`` from an absent field and
an object from any other document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(c: Column | str) -> Column:
    """VARIANT of the body; NULL when the text is not valid JSON."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_parse_json(c)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The field as VARIANT; SQL NULL when absent, a variant null when sent as null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def present(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def json_type(v: Column, name: str) -> Column:
    """JSON type of a field as Spark names it: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (null), OBJECT..., ARRAY...; NULL when absent."""
    return F.schema_of_variant(field(v, name))


def is_null_value(v: Column, name: str) -> Column:
    return F.coalesce(F.is_variant_null(field(v, name)), F.lit(False))


def is_string(v: Column, name: str) -> Column:
    return F.coalesce(json_type(v, name) == "STRING", F.lit(False))


def is_number(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL("),
                      F.lit(False))


def as_string(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def as_decimal(v: Column, name: str, precision: int = 38, scale: int = 10) -> Column:
    return F.try_variant_get(v, f"$.{name}", f"decimal({precision},{scale})")


def as_integer(v: Column, name: str) -> Column:
    """A JSON number with a whole value, however written (2, 2.0, 2e0), as bigint; else NULL."""
    exact, rough = as_decimal(v, name), F.try_variant_get(v, f"$.{name}", "double")
    return F.when(is_number(v, name) & (exact == F.floor(exact)) & (rough == F.floor(rough)), exact.try_cast("bigint"))
