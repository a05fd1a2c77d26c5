"""Date parsing for the differently shaped feeds.

All three parsers are null-safe column expressions: a value that cannot be
read gives null instead of failing the task, which matters with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from precinct.functions.text import as_col, nullify, parse_long, strip

# Month abbreviations accepted by date_from_parts (exact, case-sensitive).
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Epoch milliseconds of 0001-01-01T00:00Z and of 9999-12-31T23:59:59.999Z.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999
_MS_PER_DAY = 86400000

_TIME = r"[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
# year-month-day with '-' or '/', optional time and UTC offset.
_YMD = r"^((?!0000)[0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T]" + _TIME + r" ?" + _OFFSET + r")?$"
# month/day/year, optional time with optional AM/PM.
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})( " + _TIME + r"( ?[AaPp][Mm])?)?$"
# Both forms in one pattern: groups 1-3 hold year, month, day of the first
# form, groups 9-11 month, day, year of the second.  Any other text matches whole,
# without groups.
_EITHER = "^(?:" + _YMD[1:-1] + "|" + _MDY[1:-1] + ")$|(?s)^.*$"


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or null when the parts do not form one."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = (year.between(1, 9999) & month.between(1, 12) & day.between(1, 31))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date from a year, a month abbreviation and a day.

    Any month text other than an exact abbreviation reads as January; a null
    day reads as 1; a null year, a non-integer day or an impossible date give
    null.
    """
    y = parse_long(nullify(year))
    m_txt = nullify(month)
    m = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS]), m_txt),
                   F.lit(0))
    m = F.when(m == 0, F.lit(1)).otherwise(m)
    d_txt = nullify(day)
    d = F.when(d_txt.isNull(), F.lit(1)).otherwise(parse_long(d_txt))
    return make_date_or_null(y, m, d)


def date_from_epoch_ms(ms: Column | str) -> Column:
    """UTC calendar date of integer epoch milliseconds, else null.

    Pure arithmetic on the day number, so it does not depend on the session
    time zone.
    """
    v = parse_long(nullify(ms))
    v = F.when(v.between(_MIN_MS, _MAX_MS), v)
    return F.date_from_unix_date(F.floor(v / F.lit(_MS_PER_DAY)).cast("int"))


def date_from_text(text: Column | str) -> Column:
    """Lenient text date, each row parsed on its own.

    Accepts year-month-day ('-' or '/') with an optional time and offset, and
    month/day/year with an optional 12- or 24-hour time.  The date is taken as
    written: time and offset are ignored.  Both forms are rewritten to
    ``year-month-day``, which is cast, so impossible dates give null.  Year 0000
    does not exist in the calendar the dates are written in.
    """
    # Groups that did not match expand to nothing.  Each step uses the one before
    # it once, as Spark would otherwise compute that again for every use.
    canonical = F.regexp_replace(strip(nullify(as_col(text))), _EITHER, "$1$11-$2$9-$3$10")
    return canonical.try_cast("date")
