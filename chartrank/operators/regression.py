"""One-variable least squares per group, from exact sums.

Per group, with x the view count and y the chart position:

    n, Sx, Sy, Sxx, Sxy, Syy           exact DECIMAL sums
    Vx = n*Sxx - Sx^2   Vy = n*Syy - Sy^2   C = n*Sxy - Sx*Sy
    slope      = 0 if Vx = 0 else C / Vx
    intercept  = (Sy - slope*Sx) / n
    predict(x) = (Sy + slope*(n*x - Sx)) / n
    r2         = NULL if Vy = 0, 0 if Vx = 0, else C^2 / (Vx*Vy)

The sums merge across partitions, so the fit is a single partial-then-final
aggregation whatever the number of groups.  The three V/C terms are formed in
DECIMAL before converting to DOUBLE, which keeps large, close view counts exact
(a plain double fit loses the slope there).  Squares of 64-bit counts would
overflow 38 digits, so x is summed in two halves, x = h * 2^32 + l, and the
halves' terms are joined with exact carries.  Groups of over a billion rows may
still overflow; Spark's ANSI mode then raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DEC = "decimal(20,0)"
_HALF = "decimal(10,0)"
BASE = 1 << 32


def _products(x: Column, y: Column) -> dict[str, Column]:
    """What is summed over a group's rows: both halves of x, y, and their products."""
    x = x.cast("long")
    h, l, y = F.shiftright(x, 32).cast(_HALF), x.bitwiseAND(F.lit(BASE - 1)).cast(_HALF), y.cast(_HALF)
    return {"h": h, "l": l, "y": y, "hh": h * h, "hl": h * l, "ll": l * l, "hy": h * y, "ly": l * y, "yy": y * y}


def moment_aggs(x: Column, y: Column) -> list[Column]:
    """Aggregates for the exact sums, as columns ``m_*``."""
    return [F.count(F.lit(1)).alias("m_n"), *(F.sum(term).alias(f"m_{name}") for name, term in _products(x, y).items())]


def remove_row(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Moments with one row (x, y) taken out, e.g. a held-out row."""
    without = {f"m_{name}": F.col(f"m_{name}") - term for name, term in _products(x, y).items()}
    return df.withColumns({"m_n": F.col("m_n") - 1, **without})


def _term(a: str, b: str) -> Column:
    """n * Sab - Sa * Sb, exactly."""
    return F.col("m_n").cast(_DEC) * F.col(f"m_{a}{b}") - F.col(f"m_{a}") * F.col(f"m_{b}")


def _joined(*digits: Column) -> Column:
    """The number with these digits in base 2^32, lowest first, as DOUBLE.

    Digits may be negative or exceed the base: what does not fit is carried on
    exactly, so nothing large is left to cancel out in DOUBLE.
    """
    value, carry = F.lit(0.0), F.lit(0).cast(_HALF)
    for place, digit in enumerate(digits):
        digit = digit + carry
        if place < len(digits) - 1:
            rest = F.pmod(digit, F.lit(BASE).cast(_HALF))
            carry = ((digit - rest) / F.lit(BASE).cast(_HALF)).cast("decimal(30,0)")
            digit = rest
        value = value + digit.cast("double") * F.lit(float(BASE**place))
    return value


def _sum_x() -> Column:
    return F.col("m_h") * F.lit(BASE).cast(_HALF) + F.col("m_l")


def fit(df: DataFrame) -> DataFrame:
    """Add ``slope``, ``intercept``, ``r2`` and the helper terms to moment rows."""
    out = df.withColumns({
        "__vx": _joined(_term("l", "l"), _term("h", "l") * 2, _term("h", "h")),
        "__vy": _term("y", "y").cast("double"),
        "__c": _joined(_term("l", "y"), _term("h", "y")),
    })
    slope = F.when(F.col("__vx") == 0, F.lit(0.0)).otherwise(F.col("__c") / F.col("__vx"))
    out = out.withColumn("slope", slope)
    sy, sx = F.col("m_y").cast("double"), _sum_x().cast("double")
    out = out.withColumn("intercept", (sy - F.col("slope") * sx) / F.col("m_n").cast("double"))
    r2 = (
        F.when(F.col("__vy") == 0, F.lit(None).cast("double"))
        .when(F.col("__vx") == 0, F.lit(0.0))
        .otherwise((F.col("__c") / F.col("__vx")) * (F.col("__c") / F.col("__vy")))
    )
    return out.withColumn("r2", r2)


# What ``predict`` needs of a fitted model.
PREDICT_COLUMNS = ["m_n", "m_h", "m_l", "m_y", "slope"]


def predict(x: Column) -> Column:
    """prediction(x) = (Sy + slope*(n*x - Sx)) / n, using the model columns in scope."""
    n = F.col("m_n")
    centred = (n.cast(_DEC) * x.cast(_DEC) - _sum_x()).cast("double")
    return (F.col("m_y").cast("double") + F.col("slope") * centred) / n.cast("double")


def model_columns() -> list[Column]:
    """The stored model: n, exact sums of x and y, slope, intercept, r2."""
    return [
        F.col("m_n").alias("n"),
        _sum_x().cast("decimal(38,0)").alias("sum_x"),
        F.col("m_y").cast("decimal(38,0)").alias("sum_y"),
        "slope",
        "intercept",
        "r2",
    ]
