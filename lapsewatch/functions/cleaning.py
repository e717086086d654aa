"""Sanitize raw numeric values for aggregation.

All raw numbers are doubles, including dates. NaN would propagate through sums and an invalid date would fail
the job, so both are converted to null here and need no handling downstream.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_LIMIT = float(2**63)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def finite(name: str) -> Column:
    """Replace NaN and +/-infinity in the named column with null. Spark orders NaN above infinity."""
    value = quote_identifier(name)
    return F.expr(f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END")


def parse_yyyymmdd(name: str) -> Column:
    """Parse a numeric yyyymmdd column. Return null unless the value is an eight-digit integer and a valid date.

    Integer arithmetic is several times faster than formatting and parsing strings. The conditions are nested
    so that neither the cast nor ``make_date`` receives a value that would raise an error in ANSI mode.
    """
    value = quote_identifier(name)
    year = f"int({value} / 10000)"
    month = f"int({value} / 100) % 100"
    day = f"int({value}) % 100"
    return F.expr(f"""
        CASE WHEN {value} >= 10000101 AND {value} <= 99991231 AND {value} = rint({value}) THEN
          CASE WHEN {month} >= 1 AND {month} <= 12 AND {day} >= 1 THEN
            CASE WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
                 THEN make_date({year}, {month}, {day})
            END
          END
        END""")


def evaluate_once(value: Column) -> Column:
    """Wrap a ``select`` expression so that it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown through a projection inlines the column's full expression at every reference.
    For large expressions this duplicates work and can exceed the JVM's JIT compilation limit, making a scan
    twenty times slower. Spark does not push filters below a generator.
    """
    return F.explode(F.array(value))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def truncate_to_long(value: Column) -> Column:
    """Truncate toward zero. Values beyond the range of a bigint saturate instead of raising."""
    return clip(value, -_LONG_LIMIT, _LONG_LIMIT).cast("long")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]
