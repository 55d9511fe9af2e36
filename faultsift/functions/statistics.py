"""Aggregates that return exact zeros or nulls instead of floating-point noise or errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Quantile sketches have a relative rank error of at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def deviation(name: str) -> Column:
    """Compute the population standard deviation, returning exactly 0 for constant values."""
    return expr(
        f"CASE WHEN min(`{name}`) = max(`{name}`) THEN 0D ELSE stddev_pop(`{name}`) END"
    )


def slope(name: str, x_col: str) -> Column:
    """Compute the least-squares slope: 0 for one row or constant values, null if any is null."""
    return expr(f"""CASE WHEN count(*) < 2 THEN 0D
                 WHEN count(`{name}`) < count(*) THEN NULL
                 WHEN min(`{name}`) = max(`{name}`) THEN 0D
                 ELSE regr_slope(`{name}`, `{x_col}`) END""")


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson correlation over non-null pairs; null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = finite_or_null(
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
    is_defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & coefficient.isNotNull()
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), coefficient)))
