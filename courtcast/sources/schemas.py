"""Declared schemas of the landed inputs and of the tables the library writes.

Inputs are always read with these schemas, never inferred, so a malformed file
fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TEAM_LOG = _schema(
    ("game_id", StringType()),
    ("game_date", StringType()),
    ("season", StringType()),
    ("league_id", LongType()),
    ("team_id", LongType()),
    ("matchup", StringType()),
    ("pts", IntegerType()),
    ("loaded_at", TimestampType()),
)

PLAYER_LOG = _schema(
    ("game_id", StringType()),
    ("game_date", StringType()),
    ("season", StringType()),
    ("league_id", LongType()),
    ("team_id", LongType()),
    ("player_id", LongType()),
    ("player_name", StringType()),
    ("min", DoubleType()),
    ("pts", IntegerType()),
    ("reb", IntegerType()),
    ("ast", IntegerType()),
    ("plus_minus", DoubleType()),
    ("loaded_at", TimestampType()),
)

QUOTES = _schema(
    ("game_id", LongType()),
    ("book_name", StringType()),
    ("team_id", LongType()),
    ("a_team_id", LongType()),
    ("price1", DoubleType()),
    ("price2", DoubleType()),
    ("quoted_at", TimestampType()),
)

HOME_FLAGS = _schema(
    ("game_id", LongType()),
    ("team_id", LongType()),
    ("is_home", StringType()),
)

TEAMS = _schema(
    ("team_id", LongType()),
    ("league_id", LongType()),
    ("full_name", StringType()),
    ("abbreviation", StringType()),
)

MATCHUPS = _schema(
    ("pairing_id", LongType()),
    ("home_team_id", LongType()),
    ("away_team_id", LongType()),
    ("home_rest_days", IntegerType()),
    ("away_rest_days", IntegerType()),
)

GAMES = _schema(
    ("game_id", StringType()),
    ("game_date", DateType()),
    ("season", StringType()),
    ("league_id", LongType()),
    ("home_team_id", LongType()),
    ("away_team_id", LongType()),
    ("home_pts", IntegerType()),
    ("away_pts", IntegerType()),
    ("home_win", IntegerType()),
)

PLAYER_STATS = _schema(
    ("game_id", StringType()),
    ("game_date", DateType()),
    ("season", StringType()),
    ("league_id", LongType()),
    ("team_id", LongType()),
    ("player_id", LongType()),
    ("player_name", StringType()),
    ("minutes", DoubleType()),
    ("pts", IntegerType()),
    ("reb", IntegerType()),
    ("ast", IntegerType()),
    ("plus_minus", DoubleType()),
)

ODDS = _schema(
    ("game_id", StringType()),
    ("market_p_home", DoubleType()),
    ("home_ml", DoubleType()),
    ("away_ml", DoubleType()),
    ("n_books", LongType()),
)

PREDICTIONS = _schema(
    ("model", StringType()),
    ("game_id", StringType()),
    ("season", StringType()),
    ("home_win", IntegerType()),
    ("p", DoubleType()),
)

INPUTS = {
    "team_log": TEAM_LOG,
    "player_log": PLAYER_LOG,
    "quotes": QUOTES,
    "home_flags": HOME_FLAGS,
    "teams": TEAMS,
    "matchups": MATCHUPS,
}

# Model features, in the order every learner sees them.
TEAM_FEATURES = [
    "rest_days",
    "is_b2b",
    "games_last_7",
    "roll_pdiff_5",
    "roll_pdiff_10",
    "win_pct_std",
]
FEATURES = (
    ["home_elo", "away_elo"]
    + [f"home_{c}" for c in TEAM_FEATURES]
    + [f"away_{c}" for c in TEAM_FEATURES]
    + ["home_roster_strength", "away_roster_strength"]
)

BOOLEAN = BooleanType()
