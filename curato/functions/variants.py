"""Helpers for JSON values held as Spark variants.

Feed fields arrive as a JSON number or a JSON string, and the lenient rules
treat the two differently (the number 0 is "absent", the string "0" is 0).
A variant keeps that distinction: a missing field is SQL NULL, an explicit
JSON null is a variant null, and the type of a scalar is cheap to read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_type(v) -> Column:
    """Type name of a scalar variant: STRING, BIGINT, DOUBLE, DECIMAL(p,s), VOID, ..."""
    return F.schema_of_variant(_col(v))


def is_numeric_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def field(v, name: str) -> Column:
    """The variant at key `name` of a variant object (SQL NULL when missing)."""
    return F.variant_get(_col(v), f"$.{_quote(name)}", "variant")


def _quote(name: str) -> str:
    return name if name.isidentifier() else '["' + name.replace('"', '\\"') + '"]'


def as_object(v) -> Column:
    """The variant if it is a JSON object, else NULL."""
    v = _col(v)
    return F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), v)


def object_size(v) -> Column:
    """Number of keys of a JSON object variant; NULL for anything else."""
    return F.size(F.try_variant_get(_col(v), "$", "map<string,variant>"))


def array_size(v) -> Column:
    """Number of elements of a JSON array variant; NULL for anything else."""
    return F.size(F.try_variant_get(_col(v), "$", "array<variant>"))


def is_json_null(v) -> Column:
    return F.is_variant_null(_col(v))


def text_or(v, missing: str | None = "") -> Column:
    """Text of a scalar field: missing gives `missing`, JSON null gives NULL."""
    v = _col(v)
    return F.when(v.isNull(), F.lit(missing)).otherwise(F.try_variant_get(v, "$", "string"))


def number_or(v, target: str, missing=0) -> Column:
    """A numeric field: missing gives `missing`, JSON null gives NULL."""
    v = _col(v)
    return F.when(v.isNull(), F.lit(missing).cast(target)).otherwise(F.try_variant_get(v, "$", target))
