"""Numeric parsing, arithmetic, rounding and formatting.

An amount is a double interpreted as its shortest decimal representation, so 0.1 means exactly one
tenth. Amounts are summed as decimals, so reversals cancel to exactly 0 and totals don't depend on
partition order. Anything outside the decimal type's range or scale is summed separately as a
double, so very large and very small values are not lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    expr,
    format_number,
    format_string,
    nullifzero,
    rint,
    translate,
    try_divide,
)

from quaytally.functions.text import quoted

# This type preserves the full precision of a double with a magnitude from 1 up to the limit.
_DECIMAL, _DECIMAL_LIMIT = "DECIMAL(31,16)", 1e15
_DOUBLE_DIGITS = 15

_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_GUARD_DIGITS = 6


def _number_sql(col_sql: str) -> str:
    value = (
        f"try_cast(IF({col_sql} RLIKE r'{_NUMBER_PATTERN}', {col_sql}, NULL) AS DOUBLE)"
    )
    # Convert infinities to NaN arithmetically. Unlike a conditional, this lets Spark parse the
    # string only once.
    return f"nanvl({value} + 0 * {value}, NULL)"


def number(column: str) -> Column:
    """Parse a numeric string such as ' 7 ', '-2.5' or '1e3' as a double.

    Anything else ('NaN', '7 MT', '1.000,50', or a value that overflows a double) returns null.
    """
    return expr(_number_sql(quoted(column)))


def number_or_zero(column: str) -> Column:
    """Parse a numeric string as a double, defaulting to 0 if it is null or invalid."""
    return expr(f"coalesce({_number_sql(quoted(column))}, 0D)")


def local_number(column: str) -> Column:
    """Parse a number with '.' thousands separators and a decimal comma, such as '1.000,50'."""
    return expr(_number_sql(f"replace(replace({quoted(column)}, '.'), ',', '.')"))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return expr(
        f"IF(abs({quoted(column)}) < double('Infinity'), {quoted(column)}, NULL)"
    )


def exact_sum(amount: str, where: str | None = None) -> Column:
    """Return the exact sum of `amount` over the rows matching `where`, or 0 if there are none.

    Both arguments are SQL expressions.
    """
    decimal_sql = f"try_cast({amount} AS {_DECIMAL})"
    residual_sql = f"""CASE WHEN abs({amount}) >= {_DECIMAL_LIMIT:e} THEN {amount}
                    WHEN abs({amount}) < 1 AND {amount} <> 0 THEN {amount} - double({decimal_sql}) END"""
    filter_sql = f"FILTER (WHERE {where})" if where else ""
    return expr(
        f"coalesce(double(sum({decimal_sql}) {filter_sql}), 0D) + coalesce(sum({residual_sql}) {filter_sql}, 0D)"
    )


def exact_subtract(left: Column, right: Column) -> Column:
    """Return the exact difference of two amounts."""
    decimal_diff = (left.try_cast(_DECIMAL) - right.try_cast(_DECIMAL)).cast("double")
    return coalesce(nullifzero(decimal_diff), left - right)


def plus(left: Column, right: Column) -> Column:
    """Return the exact sum of two amounts."""
    return exact_subtract(left, -right)


def exact_multiply(left: str, right: str) -> Column:
    """Multiply two SQL expressions, removing floating-point error beyond 15 significant digits."""
    product = f"({left} * {right})"
    places = (
        f"least(greatest({_DOUBLE_DIGITS - 1} - floor(log10(abs({product}))), 0), 300)"
    )
    return expr(f"rint({product} * pow(10, {places})) / pow(10, {places})")


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two columns as doubles, returning null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def reported_tonnes(amount: Column | str) -> Column:
    """Round an exact amount half to even to 2 decimal places, as a double for reporting."""
    return bround(amount, 2).cast("double")


def rounded(value: Column, places: int) -> Column:
    """Round a double half to even.

    Floating-point error is removed first, so a quotient such as 3 / 20000 is treated as a tie.
    """
    scaled = rint(value * 10.0 ** (places + _GUARD_DIGITS)) / 10.0**_GUARD_DIGITS
    return rint(scaled) / 10.0**places + 0.0


def percent_text(fraction: Column, places: int = 2) -> Column:
    """Format a fraction as a percentage, such as '12.34%'."""
    return format_string(f"%.{places}f%%", fraction * 100)


def dotted_text(value: Column) -> Column:
    """Format to 2 decimal places with '.' as both thousands and decimal separator: '1.234.56'."""
    return translate(format_number(value, 2), ",", ".")
