"""Column expressions for cleaning landed text and dating quarters.

Every function returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation.  ANSI mode is assumed:
parsing uses the ``try_`` forms, which give NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of market dates such as 'Jan 05, 2001' or 'Jan 5, 2001'.
TRADE_DATE_FORMAT = "MMM d, yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value passes through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_number(c: str | Column) -> Column:
    """Text such as '1,234.56' read as a double; NULL for '-', 'null', '' or junk."""
    return nan_to_null(F.regexp_replace(_col(c), ",", "").try_cast("double"))


def clean_whole_number(c: str | Column) -> Column:
    """Text such as '4,000,000' read as a bigint; NULL when it is not a whole number."""
    return F.regexp_replace(_col(c), ",", "").try_cast("bigint")


def parse_trade_date(c: str | Column) -> Column:
    """'MMM d, yyyy' text (one- or two-digit day) as a date; NULL unless a real date."""
    return F.try_to_date(_col(c), TRADE_DATE_FORMAT)


def parse_iso_date(c: str | Column) -> Column:
    """'yyyy-MM-dd' text as a date; NULL for anything else, 'N/A' and '02/03/2001' included."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_date(c: str | Column, fmt: str | None = None) -> Column:
    """Text as a date: with ``fmt``, that pattern; otherwise ISO 'yyyy-MM-dd',
    'MMM d, yyyy' or a bare year (its 1 January), whichever the text is."""
    c = _col(c)
    if fmt is not None:
        return F.try_to_date(c, fmt)
    return F.coalesce(parse_iso_date(c), parse_trade_date(c),
                      F.when(c.rlike(r"^\d{4}$"), F.try_to_date(c, "yyyy")))


def quarter_start(yr: str | Column = "yr", period: str | Column = "period") -> Column:
    """First day of the quarter: month 3 * period - 2, day 1."""
    return F.make_date(_col(yr), _col(period) * 3 - 2, F.lit(1))


def business_quarter_date(yr: str | Column = "yr", period: str | Column = "period") -> Column:
    """First weekday on or after the first day of month 3 * period.

    2018 Q4 gives 2018-12-03 (the 1st is a Saturday); 2020 Q1 gives 2020-03-02.
    """
    first = F.make_date(_col(yr), _col(period) * 3, F.lit(1))
    dow = F.dayofweek(first)  # 1 = Sunday, 7 = Saturday
    return (F.when(dow == 7, F.date_add(first, 2))
            .when(dow == 1, F.date_add(first, 1))
            .otherwise(first))


def next_quarter_end(d: str | Column) -> Column:
    """The earliest quarter-end date (Mar 31, Jun 30, Sep 30, Dec 31) strictly after ``d``."""
    d = _col(d)
    this_end = F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))
    return F.when(this_end > d, this_end).otherwise(F.last_day(F.add_months(this_end, 3)))


def quarter_ends_after(d: str | Column, count: int) -> Column:
    """Array of the ``count`` earliest quarter-end dates strictly after ``d``."""
    first_month = F.trunc(next_quarter_end(d), "month")
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: F.last_day(F.add_months(first_month, i * 3)),
    )


def pct_change(new: str | Column, old: str | Column) -> Column:
    """100 * (new - old) / old; NULL when either is NULL or old is zero."""
    new, old = _col(new), _col(old)
    return F.try_divide((new - old) * 100.0, old)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` places, ties to even on the binary value (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def normalized_symbol(c: str | Column = "symbol") -> Column:
    """Ticker trimmed and upper-cased: ' spx' and 'SPX' are the same symbol."""
    return F.upper(F.trim(_col(c)))


def extract_bounds(as_of: str | Column) -> tuple[Column, Column]:
    """The run date as 'yyyy-MM-dd' text and the first day of its month (the extract's end).

    The run date is passed in rather than read from the clock, so reruns repeat.
    """
    d = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of
    return F.date_format(d, "yyyy-MM-dd"), F.trunc(d, "month")
