"""Reading printed numbers.

The site prints numbers as text that may carry padding, a ``%``, a clock-style
colon (``32:15``) or placeholders.  Readers here turn such text into integers
or doubles without raising: anything that does not read becomes NULL.
Casts are guarded by a pattern first because ``try_cast`` alone accepts text
such as ``'1d'`` as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riftstats.functions.text import blank_to_null, trim_ws

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_int(text: Column) -> Column:
    """Whole text as an integer (optional sign), else NULL; overflow is NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def read_double(text: Column) -> Column:
    """Whole text as a decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def drop_one_colon(text: Column) -> Column:
    """Delete a single ``:`` (``32:15`` -> ``3215``); two or more make the value NULL."""
    without = F.replace(text, F.lit(":"), F.lit(""))
    return F.when(F.length(text) - F.length(without) <= 1, without)


def clean_string(raw: Column) -> Column:
    """Trimmed text, ``""`` and ``"-"`` read as NULL."""
    return blank_to_null(raw)


def clean_int(raw: Column) -> Column:
    """Printed value as an integer by the cleaning rules."""
    return read_int(drop_one_colon(clean_string(raw)))


def clean_double(raw: Column) -> Column:
    """Printed value as a double by the cleaning rules."""
    return read_double(drop_one_colon(clean_string(raw)))


def int_of_json_value(json_text: Column, text: Column) -> Column:
    """Integer reading of one JSON value.

    ``json_text`` is the value's JSON spelling and ``text`` its string
    content.  A JSON number is truncated toward zero; a JSON string must hold
    an integer after trimming; null, booleans and other values give NULL.
    """
    is_string = json_text.startswith('"')
    number = F.when(json_text.rlike(DECIMAL_PATTERN), json_text.try_cast("decimal(38,6)"))
    return F.when(is_string, read_int(trim_ws(text))).otherwise(number.try_cast("int"))


def thousands(text: Column) -> Column:
    """Gold printed as ``61.2k`` read as a number of thousands; NULL if unreadable."""
    t = F.regexp_replace(trim_ws(text), r"[kK]$", "")
    return read_double(t)
