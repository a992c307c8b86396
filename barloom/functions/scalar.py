"""Row-wise arithmetic and number parsing. Missing values are represented as null, never NaN."""

import sys
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ZERO_PATTERN = r"^[+-]?[0.]+([eE].*)?\z"
_PERCENTAGE_PATTERN = r"^([0-9]+(\.[0-9]+)?)%\z"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def clip(value: ColumnOrName, lower: float | None, upper: float | None) -> Column:
    """Clip the value to ``[lower, upper]``. Nulls are preserved and a bound of None is ignored."""
    value = as_column(value)
    return (
        F.when(value < F.lit(lower), lower)
        .when(value > F.lit(upper), upper)
        .otherwise(value)
    )


def log_transform(value: ColumnOrName, absolute: bool = False) -> Column:
    """Compute ``ln(1 + x)`` (null for negative x), or ``ln(1 + |x|)`` if ``absolute``."""
    value = as_column(value).cast("double")
    return F.log1p(F.abs(value)) if absolute else F.when(value >= 0, F.log1p(value))


def trend_direction(slope: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Return 1 if the slope exceeds ``tolerance``, otherwise 0 (including for null)."""
    return F.when(as_column(slope) > tolerance, 1).otherwise(0)


def band_bounds(
    middle: ColumnOrName, deviation: ColumnOrName, width: float
) -> tuple[Column, Column]:
    """Return the upper and lower bands, ``width`` deviations from the middle line."""
    middle = as_column(middle)
    offset = as_column(deviation) * width
    return middle + offset, middle - offset


def price_ranges() -> dict[str, Column]:
    """Return a bar's high-low range and its signed open-to-close change."""
    return {
        "high_low_range": F.col("high") - F.col("low"),
        "open_close_range": F.col("close") - F.col("open"),
    }


def floor_fraction(count: ColumnOrName, fraction: float | Decimal) -> Column:
    """Compute ``floor(fraction * count)`` in decimal arithmetic, so 0.29 of 100 is 29, not 28."""
    return F.floor(as_column(count) * F.lit(Decimal(str(fraction)))).cast("long")


def double_array(columns: Iterable[str]) -> Column:
    """Combine the named numeric columns into one array of doubles."""
    return F.array(*(F.col(name).cast("double") for name in columns))


def name_at(names: Iterable[str], index: ColumnOrName) -> Column:
    """Return the name at a zero-based index, or null if the index is out of range."""
    return F.get(F.lit(list(names)), as_column(index))


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the entire string is a decimal number, with an optional exponent."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, or null. Stricter than a cast, which accepts '1d'."""
    return F.when(is_decimal(text), finite_or_null(as_column(text).try_cast("double")))


def parse_long(text: ColumnOrName) -> Column:
    """Parse a decimal string such as '500.0' or '5e2' as an exact 64-bit integer, or null."""
    text = as_column(text)
    decimal_value = text.try_cast("decimal(38,18)")
    # Run the cheap range check first: casting a huge exponent to decimal is very slow.
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    long_value = F.when(
        in_range,
        F.when(decimal_value == F.floor(decimal_value), decimal_value.try_cast("long")),
    )
    return F.when(is_decimal(text), long_value.when(text.rlike(_ZERO_PATTERN), 0))


def parse_percentage(text: ColumnOrName) -> Column:
    """Parse '3.21%' as the fraction 0.0321; null if invalid. Surrounding spaces are ignored."""
    return (
        F.regexp_extract(F.trim(text), _PERCENTAGE_PATTERN, 1).try_cast("double") / 100
    )
