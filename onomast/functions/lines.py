"""Column expressions for the *line* reading rules.

A line job splits a raw line on ``;`` the way Java's ``String.split`` does:
inner empty pieces are kept and trailing empty pieces dropped. A blank line,
or one made only of semicolons, has no fields at all. All functions here
return JVM-side Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onomast.functions.common import col_of

# Every ASCII whitespace character: space, tab, LF, VT, FF, CR (Java's \s).
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def job_fields(value) -> Column:
    """Fields of a line: split on ';', trailing empty pieces dropped, [] when none remain."""
    stripped = F.rtrim(col_of(value), F.lit(";"))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, ";"))


JOB_FIELDS = "_job_fields"


def with_job_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus its line fields as an array column, computed once per line.

    Later expressions read the fields from this column; Catalyst keeps the
    split in its own projection because it is referenced more than once.
    """
    if JOB_FIELDS in df.columns:
        return df
    return df.withColumn(JOB_FIELDS, job_fields(value))


def field_at(k: int) -> Column:
    """Field ``k`` read from the precomputed fields column (see :func:`with_job_fields`)."""
    return F.get(F.col(JOB_FIELDS), F.lit(k))


def fields_count() -> Column:
    """Number of fields read from the precomputed fields column."""
    return F.size(F.col(JOB_FIELDS))


def field_count(value) -> Column:
    """Number of line fields (0 for a blank line or one of only semicolons)."""
    return F.size(job_fields(value))


def job_field(value, k: int) -> Column:
    """Field ``k`` (from 0) of a line, null when the line has no such field."""
    return F.get(job_fields(value), F.lit(k))


def drop_empty(pieces: Column) -> Column:
    """Remove empty strings from an array (the tokenizer that skips empty tokens)."""
    return F.array_remove(pieces, "")


def origin_tokens(field: Column) -> Column:
    """Origin tokens: every ASCII whitespace deleted, split on ',', empty pieces dropped."""
    return drop_empty(F.split(F.regexp_replace(field, ASCII_WHITESPACE_RUN, ""), ","))


def gender_tokens(field: Column) -> Column:
    """Gender tokens: split on ',', empty pieces dropped, no trimming or case change."""
    return drop_empty(F.split(field, ","))


def list_length(field: Column) -> Column:
    """Number of ','-pieces after trailing empty pieces are dropped.

    A field without any comma counts 1 even when empty; a field made only of
    commas counts 0. So ``','`` is 0, ``'a,'`` 1, ``',a'`` 2 and ``'a,,b'`` 3.
    """
    stripped = F.rtrim(field, F.lit(","))
    return (
        F.when(field == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, ",")))
    )


def require_fields(value, minimum: int, payload: Column, job: str, count: Column | None = None) -> Column:
    """``payload``, or a runtime error for a line with fewer than ``minimum`` fields.

    This reproduces the line jobs' all-or-nothing behaviour: one short line
    fails the whole job.
    """
    message = F.concat(
        F.lit(f"{job}: a line has fewer than {minimum} ';'-separated fields: "),
        col_of(value),
    )
    n = field_count(value) if count is None else count
    return F.when(n < minimum, F.raise_error(message)).otherwise(payload)
