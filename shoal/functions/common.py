"""Small Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so statistics and comparisons skip it."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def digits(c: Column, n: int) -> Column:
    """Integer value of ``c`` when it is exactly ``n`` ASCII digits, else null."""
    return F.when(c.rlike(f"^[0-9]{{{n}}}$"), c.cast("int"))


def clamp(c: Column, lo, hi) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def base_name(key: str | Column) -> Column:
    """Text after the last '/' of an object key."""
    return F.substring_index(col(key), "/", -1)


def replace_first(c: Column, old: str, new: str) -> Column:
    """Replace the first occurrence of the literal ``old`` in ``c``."""
    pos = F.instr(c, old)
    return F.when(pos > 0, F.overlay(c, F.lit(new), pos, F.lit(len(old)))).otherwise(c)


def strip_suffix(c: Column, suffix: str) -> Column:
    """``c`` without a trailing ``suffix``; unchanged when it does not end so."""
    return F.when(c.endswith(suffix),
                  c.substr(F.lit(1), F.length(c) - len(suffix))).otherwise(c)


def is_json_object(text: str | Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else.

    Spark's parsers stop after the first value.  Text behind it would add an
    element to a list, or end the object that is put around it.
    """
    text = col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & inside, F.lit(False))
