"""Column expressions for the *table* reading rules.

The delimited-table reader splits a line on ``;`` keeping every piece, maps a
missing piece or the marker ``\\N`` to null and keeps empty strings. The clean
load then turns empty fields into nulls and comma lists into arrays, keeping
empty pieces and spacing exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.common import col_of

NULL_MARKER = "\\N"

# A decimal number: optional sign, digits, optional point and fraction,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Characters at or below U+0020 (control characters and space).
LOW_CHARS = "".join(chr(c) for c in range(0x21))


def pieces(value) -> Column:
    """All ';'-pieces of a line, empty ones included."""
    return F.split(col_of(value), ";")


PIECES = "_pieces"


def with_pieces(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus all ';'-pieces of its lines as an array column, computed once per line."""
    if PIECES in df.columns:
        return df
    return df.withColumn(PIECES, pieces(value))


def list_at(k: int) -> Column:
    """The clean array for piece ``k``, read from the precomputed pieces column."""
    piece = F.nullif(F.get(F.col(PIECES), F.lit(k)), F.lit(NULL_MARKER))
    return split_to_array(piece)


def raw_piece(value, k: int) -> Column:
    """Piece ``k`` as the delimited reader exposes it: null if missing or exactly ``\\N``."""
    return F.nullif(F.get(pieces(value), F.lit(k)), F.lit(NULL_MARKER))


def empty_to_null(c) -> Column:
    """'' becomes null; anything else (even a single space) is kept."""
    return F.nullif(col_of(c), F.lit(""))


def split_to_array(c) -> Column:
    """Comma list to array, all pieces kept as written; null or '' gives null."""
    return F.split(empty_to_null(c), ",")


def trim_low_chars(c) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.btrim(col_of(c), F.lit(LOW_CHARS))


def lenient_double(c) -> Column:
    """Trim characters at or below U+0020, then read a decimal number; else null."""
    trimmed = trim_low_chars(c)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def typed_fields(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the four typed delimited-table columns of ``value``.

    The line is split once and the version piece trimmed once, in their own
    projections, so the per-line work is not repeated inside the conditional
    number parsing.
    """
    split_once = df.select(*keep, pieces(value).alias("_pieces"))
    k = [F.col(c) for c in keep]

    def piece(i: int) -> Column:
        return F.nullif(F.get(F.col("_pieces"), F.lit(i)), F.lit(NULL_MARKER))

    trimmed = split_once.select(
        *k,
        piece(0).alias("firstname"),
        piece(1).alias("gender"),
        piece(2).alias("origin"),
        trim_low_chars(piece(3)).alias("_version"),
    )
    v = F.col("_version")
    return trimmed.select(
        *k, "firstname", "gender", "origin", F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double")).alias("version")
    )


def clean_rows(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the four clean-table columns of each line."""
    typed = typed_fields(df, value, keep)
    return typed.select(*keep, *clean_columns("firstname", "gender", "origin", "version"))


def clean_columns(firstname, gender, origin, version) -> list[Column]:
    """Clean-table columns from raw typed columns: '' to null, lists to arrays."""
    return [
        empty_to_null(firstname).alias("firstname"),
        split_to_array(gender).alias("gender"),
        split_to_array(origin).alias("origin"),
        col_of(version).cast("double").alias("version"),
    ]


def table_list(value, k: int) -> Column:
    """The clean array for piece ``k`` of a line (1 = gender, 2 = origin)."""
    return split_to_array(raw_piece(value, k))


def array_size_nullable(arr) -> Column:
    """Array size, null for a null array."""
    return F.array_size(col_of(arr))
