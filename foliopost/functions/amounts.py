"""Column expressions for monetary amounts, which stay decimals from parsing through formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_number, lit, replace, when

from foliopost.functions.text import ColumnOrName, as_column, is_blank

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_NUMBER_PATTERN = r"\A *-?[0-9]{1,15}(?:\.[0-9]+)? *\z"


def parse_amount(cell: ColumnOrName) -> Column:
    """Parse an amount with any digit grouping, such as ``1,25,000.50``, rounding half away from zero to two decimals.

    A blank cell parses as 0, so null always indicates an unparseable value.
    """
    digits = replace(cell, lit(","))
    return (
        when(digits.rlike(_NUMBER_PATTERN), digits)
        .when(is_blank(cell), "0")
        .cast(AMOUNT_TYPE)
    )


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount with thousands separators and two decimal places: ``125,000.50``."""
    return format_number(amount, 2)


def amount_shape(cell: ColumnOrName) -> Column:
    """Classify an amount cell's format as blank, unreadable, grouped or plain."""
    return (
        when(is_blank(cell), "blank")
        .when(parse_amount(cell).isNull(), "unreadable")
        .when(as_column(cell).contains(","), "grouped")
        .otherwise("plain")
    )


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def to_paise(amount: ColumnOrName) -> Column:
    """Convert a decimal amount to integer paise (hundredths)."""
    return (as_column(amount) * 100).cast("long")


def from_paise(paise: ColumnOrName) -> Column:
    """Convert integer paise (hundredths) to a decimal amount."""
    return (as_column(paise).cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)
