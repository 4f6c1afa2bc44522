"""Column expressions for flags, bucketing and label normalization."""

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Convert `value` to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_set(flag_col: str) -> Column:
    """Check whether the 0/1 column `flag_col` is 1."""
    return F.col(flag_col) == 1


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` is one of the given types."""
    return F.col("event_type").isin(*event_types)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def bucketize(
    value: ColumnOrName, lower_bounds: Mapping[str, float], default_label: str
) -> Column:
    """Label `value` by the highest lower bound it meets, else `default_label`. Preserves nulls."""
    value = as_column(value)
    sorted_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    cases = [(value >= lower_bounds[label], label) for label in sorted_labels]
    return first_match([*cases, (value.isNotNull(), default_label)])


def clean_label(text: ColumnOrName, canonical_labels: Sequence[str]) -> Column:
    """Trim spaces and lowercase A-Z, leaving tabs and non-ASCII characters unchanged.

    Nearly all rows already match one of `canonical_labels` and skip the per-character translation.
    """
    text = as_column(text)
    cleaned = F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
    return F.when(text.isin(*canonical_labels), text).otherwise(cleaned)
