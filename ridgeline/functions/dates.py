"""Date rules: compact integer dates, calendar months and ages."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.functions.text import col_of


def parse_int_date(c: Column | str, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL for NULL or 0 and for values whose decimal text (sign included) is not
    eight characters long.  An eight-character value that is no calendar date
    is NULL too, or, with ``strict``, fails the query.
    """
    c = col_of(c)
    text = c.cast("string")
    if strict:
        return F.when((c != 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    # Eight characters and a possible date means 10000101..99991231; the parts are
    # taken arithmetically, which is much cheaper than parsing text.
    return F.when((c >= 10000101) & (c <= 99991231),
                  calendar_date(F.floor(c / 10000), F.floor(c / 100) % 100, c % 100))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of (year, month, day), or NULL when there is no such day."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                    zero, zero, zero).cast("date")


def as_date_literal(value: date | datetime | str) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    if isinstance(value, date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def as_timestamp_literal(value: datetime | str) -> Column:
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(c), "month")


def month_index(c: Column | str) -> Column:
    """Months since year 0, so differences count calendar-month boundaries."""
    c = col_of(c)
    return F.year(c) * 12 + F.month(c)


def months_between_calendar(start: Column | str, end: Column | str) -> Column:
    """12 x year difference + month difference, ignoring days."""
    return (month_index(end) - month_index(start)).cast("int")


def whole_years(birth: Column | str, on: Column) -> Column:
    """Completed years from ``birth`` to ``on``; a birthday on ``on`` counts."""
    birth = col_of(birth)
    years = F.year(on) - F.year(birth)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


# Age bands of the customer reports, lower bound inclusive.
AGE_BANDS = [(None, 20, "Under 20"), (20, 30, "20-29"), (30, 40, "30-39"),
             (40, 50, "40-49"), (50, None, "50 and above")]


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("Unknown"))
    for low, high, label in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age < high)
        expr = expr.when(cond, F.lit(label))
    return expr
