"""Scalar column functions: parsing, calendar parts, ratios and formats.

All of them return native Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (weekday number 0 to 6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Short weekday labels of the weekday report, Monday first.
DAY_SHORT_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Short month labels, January first.
MONTH_SHORT_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_timestamp(sale_date: Column | str, sale_time: Column | str) -> Column:
    """Parse ``sale_date + ' ' + sale_time`` day first into a timestamp_ntz.

    The date must be day/month/four-digit-year and the time hour:minute,
    with one or two digits for day, month, hour and minute and nothing
    else; impossible dates or times (31/02, 24:00) and null parts give
    null.  No time zone is involved, so a daylight-saving gap cannot move a
    time.

    No regular expression and no failing cast is evaluated: deleting the
    digits must leave exactly ``//`` and ``:``, each field must have the
    right length, and only then are the fields (cut with
    ``substring_index``) cast and assembled.
    """
    d, t = _col(sale_date), _col(sale_time)
    day = F.substring_index(d, "/", 1)
    month = F.substring_index(F.substring_index(d, "/", 2), "/", -1)
    year = F.substring_index(d, "/", -1)
    hour = F.substring_index(t, ":", 1)
    minute = F.substring_index(t, ":", -1)

    def short(c: Column) -> Column:
        return F.length(c).between(1, 2)

    shape = (F.translate(d, "0123456789", "") == F.lit("//")) & (F.translate(t, "0123456789", "") == F.lit(":")) \
        & short(day) & short(month) & (F.length(year) == 4) & short(hour) & short(minute)
    return F.when(
        shape,
        F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                 hour.cast("int"), minute.cast("int"), F.lit(0)),
    )


# Characters Java's \s class treats as white space.
WHITESPACE = " \t\n\x0b\f\r"


def normalize_order_id(c: Column | str, prefix: str = "RES_ORD_") -> Column:
    """Order number from an exported id: drop every prefix and every '.0',
    then leading and trailing white space (tabs included); null stays null."""
    stripped = F.replace(F.replace(_col(c), F.lit(prefix), F.lit("")), F.lit(".0"), F.lit(""))
    return F.btrim(stripped, F.lit(WHITESPACE))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """date, year, month, day_of_week (Monday = 0) and hour of a timestamp."""
    t = _col(ts)
    d = F.to_date(t)
    return {
        "date": d,
        "year": F.year(t),
        "month": F.month(t),
        "day_of_week": F.weekday(d),
        "hour": F.hour(t),
    }


def month_period(c: Column | str) -> Column:
    """Zero-padded ``yyyy-MM`` of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index + 1)


def day_name(day_of_week: Column | str, full: bool = True) -> Column:
    """Weekday name of a weekday number (0 = Monday)."""
    return _pick(DAY_NAMES if full else DAY_SHORT_NAMES, _col(day_of_week))


def month_name(month: Column | str) -> Column:
    """Short month name (``Jan``) of a month number 1-12."""
    return _pick(MONTH_SHORT_NAMES, _col(month) - 1)


def zero_money(c: Column) -> Column:
    """A money sum, 0 when there was nothing to sum."""
    return F.coalesce(c, F.lit(0)).cast("decimal(28,2)")


def round_half_even(x: Column, places: int) -> Column:
    """Round a double half to even, as ``rint(x * 10^places) / 10^places``."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double; null when ``b`` is 0 or null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def margin_pct(profit: Column | str, revenue: Column | str, places: int | None = 1,
               when_no_revenue: float | None = None, guard_non_positive: bool = False) -> Column:
    """``100 * profit / revenue``, rounded half to even when ``places`` is set.

    With zero revenue (or any revenue <= 0 if ``guard_non_positive``) the
    result is ``when_no_revenue`` (null by default).
    """
    p = _col(profit).cast("double")
    r = _col(revenue).cast("double")
    pct = F.lit(100.0) * p / r
    if places is not None:
        pct = round_half_even(pct, places)
    bad = (r <= 0) if guard_non_positive else (r == 0)
    fallback = F.lit(when_no_revenue).cast("double")
    return F.when(r.isNull(), F.lit(None).cast("double")).when(bad, fallback).otherwise(pct)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def clip_at_zero(c: Column | str) -> Column:
    """Negative values become 0; null stays null."""
    x = _col(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def flag(c: Column | str, value: str) -> Column:
    """1 if the column equals ``value`` exactly, else 0 (null gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def format_count(c: Column | str) -> Column:
    """Whole number with comma thousands separators: ``12,345``."""
    return F.format_number(_col(c).cast("decimal(38,0)"), 0)


def format_money(c: Column | str, symbol: str = "£") -> Column:
    """Money rounded half to even to whole pounds: ``£1,234``."""
    whole = F.bround(_col(c).cast("decimal(38,2)"), 0)
    return F.concat(F.lit(symbol), F.format_number(whole, 0))


def format_percent(c: Column | str, places: int = 1, missing: str = "N/A") -> Column:
    """A percentage with fixed decimals and '%': ``65.0%``; ``missing`` if null."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(missing)).otherwise(
        F.concat(F.format_string(f"%.{places}f", round_half_even(x.cast("double"), places)), F.lit("%"))
    )


def truncate_text(c: Column | str, n: int = 40) -> Column:
    """At most the first ``n`` characters, for short labels of long item names."""
    return F.substring(_col(c), 1, n)
