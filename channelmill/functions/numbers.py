"""Column expressions for counts, ratios and means, with consistent null handling and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, call_function, coalesce, lit, log1p, when


def array_size_or_zero(array_col: Column) -> Column:
    """Return the array size, counting null elements, or 0 for a null array."""
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def decimal_sum(values: Column) -> Column:
    """Sum 64-bit integers exactly, using a decimal type to avoid overflow."""
    return F.sum(values.cast("decimal(28,0)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def format_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """Format `total / count` as a plain decimal string, rounded half away from zero.

    Returns null unless `count` is positive. Spark reduces the scale when dividing a high-precision
    decimal, which would cause double rounding, so decimal division is used only on the remainder.
    """
    quotient = call_function("div", total, count)
    fraction = (total % count).cast("decimal(19,0)") / count.cast("decimal(19,0)")
    return when(count > 0, (quotient + F.round(fraction, scale)).cast("string"))


def log1p_count(counter: Column) -> Column:
    """Return ln(1 + counter) for comparing counters on a log scale, or null if it is negative."""
    return when(counter >= 0, log1p(counter))
