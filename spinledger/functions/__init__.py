"""Column expressions. All run in the JVM, and none depends on the session's time zone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, explode, get, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``select`` or ``withColumn`` expression to prevent its re-evaluation.

    The optimizer inlines a plain column's expression into the downstream filters and per-element
    operations that reference it, but it never inlines the output of a generator.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return get(transform(array(value), func), 0)


def all_not_null(first_col: ColumnOrName, *other_cols: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this is pushed down to Parquet."""
    condition = as_column(first_col).isNotNull()
    for col in other_cols:
        condition &= as_column(col).isNotNull()
    return condition
