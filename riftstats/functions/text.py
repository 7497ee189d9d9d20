"""Text cleaning expressions.

All of these are built-in Column expressions, so they run inside whole-stage
code generation.  Java regular expressions need ``(?U)`` for ``\\s`` to
cover Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip() removes it: ASCII controls, the
# no-break and other spaces of U+2000 to U+200A, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters a file name may not hold; each becomes an underscore.
UNSAFE_FILE_CHARS = '\\/*?:"<>|'


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space from both ends (``trim`` alone only removes spaces)."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with ``""`` and ``"-"`` read as missing."""
    t = trim_ws(c)
    return F.when(~t.isin("", "-"), t)


def clean_text(c: Column) -> Column:
    """Delete every character except Unicode letters, digits, ``_``, ``.`` and white space.

    Combining accent marks count as part of their letter, so decomposed and
    composed spellings both keep their accents.  Minus signs and ``%`` go.
    """
    return F.regexp_replace(c, r"(?U)[^\p{L}\p{M}\p{Nd}_.\s]", "")


def sanitize_file_name(c: Column) -> Column:
    """Replace each character that is unsafe in a file name with ``_``."""
    return F.translate(c, UNSAFE_FILE_CHARS, "_" * len(UNSAFE_FILE_CHARS))


def strip_percent_ends(c: Column) -> Column:
    """Player style: trim, then strip ``%`` and spaces from both ends."""
    return F.btrim(trim_ws(c), F.lit("% "))


def first_word(c: Column) -> Column:
    """The first run of non-space characters."""
    return F.regexp_extract(c, r"^\s*(\S+)", 1)
