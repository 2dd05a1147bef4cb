"""American moneyline arithmetic as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def implied_probability(price) -> Column:
    """Raw (margin-included) win probability of an American price."""
    o = _c(price)
    return F.when(o < 0, -o / (-o + F.lit(100.0))).otherwise(F.lit(100.0) / (o + F.lit(100.0)))


def valid_price(price) -> Column:
    """A usable American price: present and with absolute value at least 100."""
    o = _c(price)
    return o.isNotNull() & (F.abs(o) >= 100)


def fair_probability(p_side, p_other) -> Column:
    """Removes the bookmaker margin from a two-way market."""
    return _c(p_side) / (_c(p_side) + _c(p_other))


def american_line(prob) -> Column:
    """American price of a probability: 0.5 gives +100; fails outside (0, 1)."""
    p = _c(prob)
    line = F.when(p > 0.5, F.lit(-100.0) * p / (F.lit(1.0) - p)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - p) / p
    )
    bad = p.isNotNull() & ((p <= 0) | (p >= 1))
    return F.when(bad, F.raise_error(F.lit("probability must lie strictly between 0 and 1"))).otherwise(line)


def winning_profit(price, stake=1.0) -> Column:
    """Profit of a winning bet of ``stake`` at an American price; fails if |price| < 100."""
    o = _c(price)
    s = F.lit(float(stake)) if not isinstance(stake, Column) else stake
    profit = F.when(o > 0, s * o / F.lit(100.0)).otherwise(s * F.lit(100.0) / -o)
    bad = o.isNotNull() & (F.abs(o) < 100)
    return F.when(bad, F.raise_error(F.lit("American price must have absolute value >= 100"))).otherwise(profit)


def padded_game_id(numeric_id) -> Column:
    """Numeric game id as text, left-padded with zeros to 10 characters, never truncated."""
    s = _c(numeric_id).cast("string")
    return F.when(F.length(s) < 10, F.lpad(s, 10, "0")).otherwise(s)
