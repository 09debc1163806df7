"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adledger.schemas import ESTIMATES, MOBILE, MOBILE_SUBTYPE

# The feed file name carries the day count and the run date:
# promo_delivery_push_<k>d_<yyyyMMdd>[ (n)].csv
FEED_DAYS_PATTERN = r"push_(\d+)d_"
FEED_RUN_DATE_PATTERN = r"d_(\d{8})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_type(media: Column | str) -> Column:
    """'M' for media types that start with the mobile label, 'PC' otherwise.

    The test is a plain prefix: no trimming and no width folding. Null stays null.
    """
    m = _col(media)
    return F.when(m.startswith(MOBILE), F.lit("M")).when(m.isNotNull(), F.lit("PC"))


def report_label(media: Column | str) -> Column:
    """Collapse every mobile subtype ('无线端-…' anywhere in the text) to '无线端'."""
    m = _col(media)
    return F.when(m.contains(MOBILE_SUBTYPE), F.lit(MOBILE)).otherwise(m)


def trimmed(text: Column) -> Column:
    """``text`` without white space around it: tabs, line breaks and full-width spaces too."""
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def parse_booking_date(text: Column | str) -> Column:
    """Read a hand-typed booking date; anything unreadable becomes null.

    Only yyyy-M-d and yyyy/M/d naming a real calendar day are accepted, after
    trimming white space of any kind; '2024/2/30' and '2024.5.3' give null.
    """
    t = trimmed(_col(text))
    return F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d")).when(
        t.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"), F.try_to_date(t, "yyyy/M/d")
    )


# A number as people type it. A cast alone would also take '12d', '0x1p3' and 'NaN'.
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _read_number(text: Column) -> Column:
    plain = trimmed(text)
    return F.when(plain.rlike(_NUMBER), plain.try_cast("double"))


def estimate_number(text: Column | str, strict: bool = True) -> Column:
    """Turn an estimate cell into a number: exactly '-' is 0, null stays null.

    Other text is read as a number after trimming. With ``strict`` the query
    fails on text that is not a number; otherwise such text becomes null.
    """
    t = _col(text)
    value = _read_number(t)
    if strict:
        value = F.coalesce(
            value,
            F.raise_error(F.concat(F.lit("estimate is not a number: "), t)),
        )
    return F.when(t.isNull(), F.lit(None).cast("double")).when(
        t == "-", F.lit(0.0)
    ).otherwise(value)


def refuse_unreadable_estimates(rows: DataFrame) -> None:
    """Raise ValueError if an estimate cell of ``rows`` is neither '-', null nor a number.

    Reads the text estimate columns only, and stops at the first bad cell.
    """
    for name in ESTIMATES:
        if isinstance(rows.schema[name].dataType, StringType):
            bad = F.col(name).isNotNull() & estimate_number(name, strict=False).isNull()
            found = rows.where(bad).select(name).first()
            if found is not None:
                raise ValueError(f"{name} is not a number: {found[0]!r}")


def legacy_estimate_number(text: Column | str) -> Column:
    """The older reading of an estimate: every '-' becomes '0' before parsing.

    So '-5' reads 5 and '1-2' reads 102; unreadable text gives null.
    """
    return _read_number(F.regexp_replace(_col(text), "-", "0"))


def zero_to_null(value: Column | str) -> Column:
    """A zero reading means "no reading yet", so it must not overwrite a value."""
    v = _col(value)
    return F.when(v != 0, v)


def month_start(dt: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(dt), "month")


def feed_days(file_name: Column | str) -> Column:
    """Day count k from a feed file name; fails the query if the name lacks it."""
    name = _col(file_name)
    k = F.regexp_extract(name, FEED_DAYS_PATTERN, 1)
    return F.when(k != "", k.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("feed file name has no day count: "), name)).cast("int")
    )


def feed_run_date(file_name: Column | str) -> Column:
    """Run date from a feed file name; fails the query if the name lacks it."""
    name = _col(file_name)
    digits = F.regexp_extract(name, FEED_RUN_DATE_PATTERN, 1)
    return F.when(digits != "", F.to_date(digits, "yyyyMMdd")).otherwise(
        F.raise_error(F.concat(F.lit("feed file name has no run date: "), name)).cast("date")
    )


def in_window(dt: Column | str, start: Column, end: Column) -> Column:
    """True when dt lies in [start, end]; null when dt is null."""
    d = _col(dt)
    return F.when(d.isNotNull(), d.between(start, end))


def as_date(value: _dt.date | str) -> _dt.date:
    """A date from a date or an ISO text (yyyy-mm-dd)."""
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def yyyymmdd(value: _dt.date | str) -> str:
    """The run date as it appears in file names."""
    return as_date(value).strftime("%Y%m%d")
