"""Ratios and means, rounded half away from zero.

Rounding 201 / 400 = 0.5025 to three decimals gives the wrong result because 0.5025 has no exact
floating-point representation. Scaling before dividing gives 502.5, which does. Results are exact as
long as the scaled numerator is an integer below 2**52, and do not depend on summation order.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from seekerlens.functions.labels import ColumnOrName, as_column


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName | int, places: int
) -> Column:
    """Divide two integers and round to `places` decimals. Returns null for a zero denominator."""
    scale = float(10**places)
    return (
        F.round(F.try_divide(as_column(numerator) * scale, as_column(denominator)))
        / scale
    )


def pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded to one decimal."""
    return ratio(as_column(part) * 100.0, total, 1)


def pct_within(count_col: str, *group_cols: str) -> Column:
    """Return each aggregated row's `count_col` as a percentage of its group total."""
    return pct(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))


def to_scaled_int(value: ColumnOrName, places: int) -> Column:
    """Convert a value with `places` decimals to a fixed-point integer, e.g. 1.25 to 125."""
    return F.rint(as_column(value) * 10**places).cast("long")


def mean_of_rounded(value: ColumnOrName, places: int) -> Column:
    """Aggregate non-null values with `places` decimals into a mean of the same precision."""
    return ratio(F.sum(to_scaled_int(value, places)), F.count(value), 0) / 10**places


def difference(left: ColumnOrName | float, right: ColumnOrName, places: int) -> Column:
    """Return `left` - `right` for values with `places` decimals, without floating-point error."""
    return (
        to_scaled_int(as_column(left), places) - to_scaled_int(right, places)
    ) / 10**places
