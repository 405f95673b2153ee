"""Clinical column expressions: names, keys, durations, status labels.

As in ``functions.text``, plain column names give one SQL expression and
``Column`` inputs are composed with the Column API.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.text import col_of, concat_lenient, has_text, sql_names, sql_string
from martforge.rules import MartRules


def patient_name(last: Column | str, first: Column | str, middle: Column | str) -> Column:
    """Display name ``LAST, FIRST M.``: parts right-trimmed, NULL parts empty,
    the middle initial only when the middle name is not blank."""
    names = sql_names(last, first, middle)
    if names:
        ln, fn, mn = names
        return F.expr(
            f"concat(coalesce(rtrim({ln}), ''), ', ', coalesce(rtrim({fn}), ''), "
            f"CASE WHEN {mn} IS NOT NULL AND rtrim({mn}) <> '' "
            f"THEN concat(' ', substring({mn}, 1, 1), '.') ELSE '' END)")
    last, first, middle = col_of(last), col_of(first), col_of(middle)
    initial = F.when(
        has_text(middle), F.concat(F.lit(" "), F.substring(middle, 1, 1), F.lit("."))
    ).otherwise(F.lit(""))
    return F.concat(F.coalesce(F.rtrim(last), F.lit("")), F.lit(", "),
                    F.coalesce(F.rtrim(first), F.lit("")), initial)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    names = sql_names(ts)
    if names:
        return F.expr(f"to_date({names[0]})")
    return F.to_date(col_of(ts))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    names = sql_names(c)
    if names:
        return F.expr(f"trunc(to_date({names[0]}), 'month')")
    return F.trunc(F.to_date(col_of(c)), "month")


def encounter_key(ts: Column | str, pat_id: Column | str) -> Column:
    """Patient-day encounter key ``yyyyMMdd-<pat_id>``; NULL if either is NULL."""
    names = sql_names(ts, pat_id)
    if names:
        return F.expr(f"concat(date_format({names[0]}, 'yyyyMMdd'), '-', CAST({names[1]} AS STRING))")
    return F.concat(F.date_format(col_of(ts), "yyyyMMdd"), F.lit("-"), col_of(pat_id).cast("string"))


def charge_fallback_key(create_ts: Column | str, chg_id: Column | str,
                        pat_id: Column | str) -> Column:
    """Charge-specific key ``yyyyMMdd-<chg_id>-<pat_id>`` from the creation day;
    NULL parts are written as empty text."""
    names = sql_names(create_ts, chg_id, pat_id)
    if names:
        ts, chg, pat = names
        return F.expr(f"concat(coalesce(date_format({ts}, 'yyyyMMdd'), ''), '-', "
                      f"coalesce(CAST({chg} AS STRING), ''), '-', coalesce(CAST({pat} AS STRING), ''))")
    return concat_lenient(F.date_format(col_of(create_ts), "yyyyMMdd"), F.lit("-"),
                          chg_id, F.lit("-"), pat_id)


def duration_hr_min(minutes: Column | str) -> Column:
    """Whole minutes as ``HH:MM`` text (at least two digits each); NULL for NULL."""
    names = sql_names(minutes)
    if names:
        m = f"CAST({names[0]} AS BIGINT)"
        return F.expr(f"CASE WHEN {m} IS NOT NULL THEN format_string('%02d:%02d', "
                      f"CAST(({m} - {m} % 60) / 60 AS BIGINT), {m} % 60) END")
    m = col_of(minutes).cast("long")
    hours = (m - m % 60) / 60
    return F.when(m.isNotNull(), F.format_string("%02d:%02d", hours.cast("long"), m % 60))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds, whatever the session's time zone."""
    seconds = (col_of(end) - col_of(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double, exact to the microsecond."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def decode_status(status: Column | str, rules: MartRules) -> Column:
    """Administration status code to its label; other values and NULL give the
    'other' label."""
    names = sql_names(status)
    if names:
        cases = " ".join(f"WHEN {i} THEN {sql_string(label)}" for i, label in enumerate(rules.status_labels))
        return F.expr(f"CASE {names[0]} {cases} ELSE {sql_string(rules.other_status_label)} END")
    labels = F.create_map(*[x for i, label in enumerate(rules.status_labels)
                            for x in (F.lit(i), F.lit(label))])
    return F.coalesce(F.try_element_at(labels, col_of(status)), F.lit(rules.other_status_label))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def sql_ts(value) -> str:
    """The same literal written for SQL."""
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
