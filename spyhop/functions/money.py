"""Exact monetary arithmetic. Sums and comparisons use decimals; only reported values are cast to double."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An uncast sum is decimal(38,12), and Spark reduces the scale of any result computed from that type.
# A precision of 32 leaves headroom to add, subtract and scale totals without loss.
TOTAL_TYPE = "decimal(32,12)"


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def decimal_literal(number: float) -> Column:
    """Convert a float such as 0.1 to an exact decimal literal rather than the nearest double."""
    return F.lit(Decimal(f"{Decimal(str(number)):f}"))


def exceeds_percent(part: str, whole: str, percent: Column) -> Column:
    """Check whether `part` is strictly above `percent` of a positive `whole`. Cross-multiplies to avoid rounding."""
    return F.col(part) * 100 > F.col(whole) * percent


def safe_ratio(numerator: str, denominator: str, scale: int = 1) -> Column:
    """Return `scale * numerator / denominator` as a double, or null unless `denominator` is positive."""
    return F.expr(
        f"IF({denominator} > 0, double({numerator} * {scale}) / double({denominator}), NULL)"
    )


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast final decimal results to double for display."""
    return df.withColumns({name: F.col(name).cast("double") for name in columns})
