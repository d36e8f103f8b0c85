"""Calendar days and months as consecutive integers, so adjacency can be checked by subtraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_from_unix_date, lit, unix_date, when

from spinledger.functions import ColumnOrName, as_column, integer_divide
from spinledger.functions.clock import zero_pad

MONTHLY = "Monthly"
DAILY = "Daily"


def day_number(ts: ColumnOrName) -> Column:
    """Return the number of days from 1970-01-01 to the date of ``ts``."""
    return unix_date(as_column(ts).cast("date"))


def month_number(ts: ColumnOrName) -> Column:
    """Return the number of months from January of year 0 to the month of ``ts``."""
    return F.year(ts) * 12 + F.month(ts) - 1


def parse_month_number(label: str) -> int:
    """Parse a 'yyyy-MM' parameter into its :func:`month_number`."""
    year, _, month = label.partition("-")
    if not (year.isdigit() and month.isdigit() and 1 <= int(month) <= 12):
        raise ValueError(f"Expected a month as 'yyyy-MM', got {label!r}.")
    return int(year) * 12 + int(month) - 1


def day_label(number: ColumnOrName) -> Column:
    """Format a day number as 'yyyy-MM-dd'."""
    return date_from_unix_date(number).cast("string")


def month_label(number: ColumnOrName) -> Column:
    """Format a month number as 'yyyy-MM'."""
    year = integer_divide(number, 12)
    month = as_column(number) % 12 + 1
    return concat(zero_pad(year, 4), lit("-"), zero_pad(month))


def period_label(number: ColumnOrName) -> Column:
    """Format a month or day number according to the row's ``period`` column."""
    return when(col("period") == MONTHLY, month_label(number)).otherwise(
        day_label(number)
    )


def period_number(label: ColumnOrName) -> Column:
    """Convert a label to its month or day number; the inverse of :func:`period_label`."""
    date = as_column(label).cast("date")
    return when(col("period") == MONTHLY, month_number(date)).otherwise(
        day_number(date)
    )
