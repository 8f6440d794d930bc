"""The reading rules written as DuckDB SQL text.

The reference SQL beside each report is built from these fragments so that
an independent engine states what each report returns. DuckDB lists are
1-based, hence the ``k + 1`` below.
"""

from __future__ import annotations

# ASCII whitespace (space, tab, LF, VT, FF, CR) as an RE2 class.
SQL_ASCII_WS = r"[ \t\n\x0B\f\r]"
# Unicode White_Space characters as an RE2 class.
SQL_UNICODE_WS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SQL_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def job_fields(v: str) -> str:
    return f"(CASE WHEN rtrim({v}, ';') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({v}, ';'), ';') END)"


def field_count(v: str) -> str:
    return f"len({job_fields(v)})"


def job_field(v: str, k: int) -> str:
    return f"({job_fields(v)})[{k + 1}]"


def origin_tokens(f: str) -> str:
    return f"list_filter(string_split(regexp_replace({f}, '{SQL_ASCII_WS}', '', 'g'), ','), lambda x: x <> '')"


def gender_tokens(f: str) -> str:
    return f"list_filter(string_split({f}, ','), lambda x: x <> '')"


def list_length(f: str) -> str:
    return (
        f"(CASE WHEN {f} = '' THEN 1 WHEN rtrim({f}, ',') = '' THEN 0 "
        f"ELSE len(string_split(rtrim({f}, ','), ',')) END)"
    )


def raw_piece(v: str, k: int) -> str:
    return f"nullif(string_split({v}, ';')[{k + 1}], '\\N')"


def table_list(v: str, k: int) -> str:
    p = raw_piece(v, k)
    return f"(CASE WHEN {p} = '' THEN NULL ELSE string_split({p}, ',') END)"


def lenient_double(p: str) -> str:
    t = f"regexp_replace({p}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{SQL_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def clean_row(v: str) -> str:
    """The four clean columns of a line under the table rules."""
    return (
        f"nullif({raw_piece(v, 0)}, '') AS firstname, {table_list(v, 1)} AS gender, "
        f"{table_list(v, 2)} AS origin, {lenient_double(raw_piece(v, 3))} AS version"
    )


def normalize(x: str) -> str:
    """Trim Unicode white space and lower-case; '' becomes null."""
    return f"nullif(lower(regexp_replace({x}, '^{SQL_UNICODE_WS}+|{SQL_UNICODE_WS}+$', '', 'g')), '')"


def name_key(x: str) -> str:
    """``normalize`` in composed Unicode form."""
    return f"nfc_normalize({normalize(x)})"


def latest_delivery(table: str) -> str:
    """The lines of each source file's latest delivery."""
    return f"(SELECT * FROM {table} QUALIFY landed_at = max(landed_at) OVER (PARTITION BY source_file))"


def percent_float(n: str, total: str) -> str:
    return f"((CAST({n} AS FLOAT) / CAST({total} AS FLOAT)) * CAST(100 AS FLOAT))"


def percent_double(n: str, total: str) -> str:
    return f"(CAST({n} AS DOUBLE) * 100 / nullif(CAST({total} AS DOUBLE), 0))"
