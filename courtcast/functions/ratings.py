"""Elo rating formulas as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating defaults: start value, update size, logistic scale and home bonus in rating points.
INITIAL_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0
HOME_ADVANTAGE = 60.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def expected_home(home_elo, away_elo, home_adv: float = HOME_ADVANTAGE, scale: float = SCALE) -> Column:
    """Home-win probability implied by two ratings and the home bonus."""
    diff = _c(away_elo) - (_c(home_elo) + F.lit(float(home_adv)))
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), diff / F.lit(float(scale))))
