"""Proper scoring rules as Column expressions."""

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Default clipping of forecasts before the logarithm (double-precision machine epsilon).
EPS = 2.220446049250313e-16
# Clipping used by the season report pages.
REPORT_EPS = 1e-15


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clipped(p, eps: float = EPS) -> Column:
    return F.least(F.greatest(_c(p), F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(y, p, eps: float = EPS) -> Column:
    """Per-row log loss of forecast ``p`` for a 0/1 outcome ``y``."""
    q = clipped(p, eps)
    yy = _c(y).cast("double")
    return -(yy * F.log(q) + (F.lit(1.0) - yy) * F.log(F.lit(1.0) - q))


def brier_term(y, p) -> Column:
    return F.pow(_c(p) - _c(y).cast("double"), 2)


def hit_term(y, p) -> Column:
    """1.0 when the call ``p > 0.5`` matches the outcome (0.5 calls an away win)."""
    return ((_c(p) > 0.5).cast("int") == _c(y)).cast("double")


def entropy(b, eps: float = EPS) -> Column:
    """Log loss of forecasting the rate ``b`` for every row of a set whose mean outcome is ``b``."""
    q = clipped(b, eps)
    return -(_c(b) * F.log(q) + (F.lit(1.0) - _c(b)) * F.log(F.lit(1.0) - q))


def score_columns(y="home_win", p="p", eps: float = EPS) -> list[Column]:
    """n, log_loss, brier and accuracy aggregates over a forecast set."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(log_loss_term(y, p, eps)).alias("log_loss"),
        F.avg(brier_term(y, p)).alias("brier"),
        F.avg(hit_term(y, p)).alias("accuracy"),
    ]


def normal_cdf(z: Column) -> Column:
    """Probability that a standard normal variable is below ``z``; null for a null ``z``."""

    # Spark has no error function.
    def below(values: pd.Series) -> pd.Series:
        return values.map(lambda v: math.erfc(-v / math.sqrt(2.0)) / 2, na_action="ignore")

    return F.pandas_udf(below, "double")(z)
