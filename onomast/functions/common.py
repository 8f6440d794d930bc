"""Small shared column helpers: labels, percentages and Unicode-aware normalizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: TAB..CR, space, NEL, no-break space, ogham
# space mark, en quad..hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_label(n, prefix: str = "x=") -> Column:
    """``'x=' || n`` with the number in decimal; null stays null."""
    return F.concat(F.lit(prefix), col_of(n).cast("string"))


def percent_double(count, total) -> Column:
    """count * 100 / total in double precision; null when total is 0."""
    return F.try_divide(col_of(count).cast("double") * F.lit(100.0), col_of(total).cast("double"))


def percent_float(count, total) -> Column:
    """(count / total) * 100 with each step rounded to 32-bit float; -1 when total is 0.

    Counts go through double (exact below 2^53) and then float, so Catalyst
    cannot fold the float rounding away. A float quotient computed in double
    and rounded once to float equals true float32 division.
    """
    c = col_of(count).cast("double").cast("float")
    t = col_of(total).cast("double").cast("float")
    share = (c / t).cast("float")
    return (
        F.when(col_of(total) == 0, F.lit(-1.0).cast("float"))
        .otherwise((share * F.lit(100.0).cast("float")).cast("float"))
    )


def strip_unicode_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(UNICODE_WHITESPACE_CHARS))


def normalize_token(c) -> Column:
    """Trim Unicode white space and lower-case; '' becomes null (dropped by callers)."""
    return F.nullif(F.lower(strip_unicode_whitespace(c)), F.lit(""))


def sort_bytes(arr) -> Column:
    """Sort a string array ascending in UTF-8 byte order (Spark's binary collation)."""
    return F.array_sort(col_of(arr))
