"""Text comparison helpers.

The EHR compares text ignoring case and trailing blanks, so ``'OV '`` equals
``'ov'``. Spark compares exactly; these helpers build the folded keys and the
blank tests the jobs use, all as JVM-side column expressions.

Given plain column names, a helper returns one SQL expression
(``F.expr``), which costs one call into the JVM however large the
expression is; given ``Column`` objects it composes the same expression with
the Column API.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(c: Column | str) -> str | None:
    """Backquoted SQL name of a plain column name, else None."""
    if isinstance(c, str) and _IDENT.match(c):
        return f"`{c}`"
    return None


def sql_names(*cols: Column | str) -> list[str] | None:
    names = [sql_name(c) for c in cols]
    return None if any(n is None for n in names) else names


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _folded(values: Iterable[str]) -> list[str]:
    return sorted({v.rstrip(" ").lower() for v in values})


def match_key(c: Column | str) -> Column:
    """Comparison key: trailing blanks removed, lower case. NULL stays NULL."""
    n = sql_name(c)
    if n:
        return F.expr(f"lower(rtrim({n}))")
    return F.lower(F.rtrim(col_of(c)))


def is_blank(c: Column | str) -> Column:
    """Empty or only spaces; NULL is not blank (the test is NULL)."""
    n = sql_name(c)
    if n:
        return F.expr(f"rtrim({n}) = ''")
    return F.rtrim(col_of(c)) == F.lit("")


def is_null_or_blank(c: Column | str) -> Column:
    n = sql_name(c)
    if n:
        return F.expr(f"({n} IS NULL OR rtrim({n}) = '')")
    c = col_of(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def has_text(c: Column | str) -> Column:
    """Neither NULL nor blank."""
    n = sql_name(c)
    if n:
        return F.expr(f"({n} IS NOT NULL AND rtrim({n}) <> '')")
    c = col_of(c)
    return c.isNotNull() & (F.rtrim(c) != F.lit(""))


def equals_any(c: Column | str, values: Iterable[str]) -> Column:
    """Case- and trailing-blank-insensitive ``IN`` over literals."""
    keys = _folded(values)
    n = sql_name(c)
    if n:
        return F.expr(f"lower(rtrim({n})) IN ({', '.join(sql_string(k) for k in keys)})")
    return match_key(c).isin(keys)


def like_any(c: Column | str, patterns: Iterable[str]) -> Column:
    """Case-insensitive ``LIKE`` against any pattern, after right-trimming.

    ``_`` matches one character and ``%`` any run, as in SQL.
    """
    patterns = list(patterns)
    if not patterns:
        return F.lit(False)
    n = sql_name(c)
    if n:
        return F.expr("(" + " OR ".join(f"rtrim({n}) ILIKE {sql_string(p)}" for p in patterns) + ")")
    trimmed = F.rtrim(col_of(c))
    out = None
    for p in patterns:
        cond = trimmed.ilike(p)
        out = cond if out is None else (out | cond)
    return out


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix test."""
    n = sql_name(c)
    if n:
        return F.expr(f"startswith(lower({n}), {sql_string(prefix.lower())})")
    return F.startswith(F.lower(col_of(c)), F.lit(prefix.lower()))


def first_non_blank(*cols: Column | str) -> Column:
    """The first argument that is neither NULL nor blank; the last argument is
    returned as it is when all earlier ones are blank."""
    names = sql_names(*cols)
    if names:
        *head, last = names
        cases = [f"CASE WHEN {h} IS NOT NULL AND rtrim({h}) <> '' THEN {h} END" for h in head]
        return F.expr(f"coalesce({', '.join(cases + [last])})")
    *head, last = [col_of(c) for c in cols]
    return F.coalesce(*[F.when(has_text(c), c) for c in head], last)


def concat_lenient(*cols: Column | str) -> Column:
    """Concatenate, writing NULL parts as empty text; separators stay."""
    return F.concat(*[F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols])
