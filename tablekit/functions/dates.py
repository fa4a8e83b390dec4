"""Short month/day/year dates and their unpadded text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_DATE = r"^([0-9]+)/([0-9]+)/([0-9]+)\z"


def parse_short_date(text: Column, century_start: int = 1950) -> Column:
    """Parse ``M/d/y`` text into a date.

    A year of exactly two digits is placed in the hundred years starting at ``century_start``
    (with 1950: 50..99 -> 1950..1999, 00..49 -> 2000..2049); any other digit count is the literal
    year. Month and day roll over: the date is 1 January of the year plus ``M - 1`` months plus
    ``d - 1`` days, so 2/30/10 is 2010-03-02. Null or empty text gives null; any other shape
    fails the job.
    """
    month = F.regexp_extract(text, SHORT_DATE, 1).cast("int")
    day = F.regexp_extract(text, SHORT_DATE, 2).cast("int")
    year_text = F.regexp_extract(text, SHORT_DATE, 3)
    literal_year = year_text.cast("int")
    two_digit_year = F.lit(century_start) + F.pmod(literal_year - F.lit(century_start % 100), F.lit(100))
    year = F.when(F.length(year_text) == 2, two_digit_year).otherwise(literal_year)
    date = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("date"))
        .when(text.rlike(SHORT_DATE), date)
        .otherwise(F.raise_error(F.concat(F.lit("not a M/d/y date: "), text)).cast("date"))
    )


def unpadded_date_text(date: Column) -> Column:
    """``year-month-day`` without zero padding, such as ``2015-10-6`` or ``4-7-1``; null for null."""
    return F.concat(
        F.year(date).cast("string"),
        F.lit("-"),
        F.month(date).cast("string"),
        F.lit("-"),
        F.dayofmonth(date).cast("string"),
    )
