"""Forecasts as they could be made on the morning of each game.

Rows of the team log land days or weeks after their game, and some correct earlier ones. So what is known of a game
changes from morning to morning. ``game_changes`` turns the log into those changes, and ``morning_forecasts`` replays a
league's ratings through them: a change takes the replay back to the earliest changed game and forward again, so
a morning costs about as much as its news, not as the league's history.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions import scoring
from courtcast.functions.dates import utc_date
from courtcast.functions.ratings import HOME_ADVANTAGE, INITIAL_RATING
from courtcast.functions.shipping import ship_by_value
from courtcast.operators import elo, ingest

ship_by_value(__name__)

FORECAST = "game_id string, league_id bigint, game_date date, home_team_id bigint, away_team_id bigint, n_known bigint, p_live double"
_SIDE = ["pts", "matchup", "game_date", "season", "league_id"]
_GAME = ["league_id", "game_date", "home_team_id", "away_team_id", "home_pts", "away_pts"]


def game_changes(team_log: DataFrame) -> DataFrame:
    """What became known about each game, and on which ``morning``.

    A row counts from the first midnight (UTC) after it landed. Each result row is a game in its new form
    (``gained``) or in the one that no longer holds. Rows landed again with equal values change nothing.
    """
    morning = F.date_add(utc_date("loaded_at"), 1).alias("morning")
    latest = F.max(F.struct("loaded_at", *_SIDE)).alias("r")
    sides = team_log.groupBy("game_id", "team_id", morning).agg(latest)
    # Each side holds until the team's next one. It is repeated for every morning with news of the game meanwhile.
    next_side = F.lead("morning").over(Window.partitionBy("game_id", "team_id").orderBy("morning"))
    news = F.collect_set("morning").over(Window.partitionBy("game_id"))
    holds = F.filter("news", lambda m: (m >= F.col("morning")) & (F.col("until").isNull() | (m < F.col("until"))))
    sides = sides.withColumns({"until": next_side, "news": news}).withColumn("known", F.explode(holds))
    sides = sides.select("game_id", "team_id", F.col("known").alias("morning"), "r.*", F.lit(1).alias("n_copies"))
    versions = ingest.classify_sides(sides, ["morning"])
    game = F.when(F.col("status") == "ok", F.struct(*_GAME))
    before = F.lag("game").over(Window.partitionBy("game_id").orderBy("morning"))
    changed = versions.select("game_id", "morning", game.alias("game")).withColumn("old", before).where(~F.col("game").eqNullSafe(F.col("old")))
    both = F.array(F.struct(F.lit(False).alias("gained"), F.col("old").alias("g")), F.struct(F.lit(True).alias("gained"), F.col("game").alias("g")))
    return changed.select("game_id", "morning", F.inline(both)).where("g is not null").select("game_id", "morning", "gained", "g.*")


class RatingHistory:
    """A league's known games in date order, of which the first ``played`` are part of the ratings."""

    def __init__(self):
        self.keys: list[tuple] = []
        self.games: dict[tuple, tuple] = {}
        self.before: list[tuple[float, float]] = []
        self.ratings: dict = {}

    @property
    def played(self) -> int:
        return len(self.before)

    def _take_back(self, to: int) -> None:
        while self.played > to:
            home, away, *_ = self.games[self.keys[self.played - 1]]
            self.ratings[home], self.ratings[away] = self.before.pop()

    def change(self, key: tuple, game: tuple, gained: bool) -> None:
        """Add or withdraw a game, and take back the games from it on."""
        at = bisect_left(self.keys, key)
        self._take_back(at)
        if gained:
            insort(self.keys, key)
            self.games[key] = game
        else:
            del self.keys[at], self.games[key]

    def play_until(self, day: date) -> None:
        """Make the ratings those after all known games before ``day``."""
        self._take_back(bisect_left(self.keys, (day, "")))
        while self.played < len(self.keys) and self.keys[self.played][0] < day:
            home, away, home_pts, away_pts = self.games[self.keys[self.played]]
            ratings = self.rating(home), self.rating(away)
            change = elo.game_update(*ratings, int(home_pts > away_pts), home_pts, away_pts)[2]
            self.before.append(ratings)
            self.ratings[home], self.ratings[away] = ratings[0] + change, ratings[1] - change

    def rating(self, team) -> float:
        return self.ratings.get(team, INITIAL_RATING)


def _forecast(batches):
    """Go through the changes and requests of one league after the other, morning by morning."""
    league, history = None, RatingHistory()
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if r["league_id"] != league:
                league, history = r["league_id"], RatingHistory()
            if r["gained"] is None:
                history.play_until(r["morning"])
                home, away = history.rating(r["home_team_id"]), history.rating(r["away_team_id"])
                p = elo.game_update(home, away, 1, None, None, home_adv=HOME_ADVANTAGE)[0]
                out.append((r["game_id"], league, r["game_date"], r["home_team_id"], r["away_team_id"], history.played, p))
            else:
                game = r["home_team_id"], r["away_team_id"], r["home_pts"], r["away_pts"]
                history.change((r["game_date"] or date.max, r["game_id"]), game, r["gained"])
        types = [pa.string(), pa.int64(), pa.date32(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        names = [f.split()[0] for f in FORECAST.split(", ")]
        columns = zip(*out) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def morning_forecasts(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Home-win probability of each requested game from the ratings known on its morning.

    ``requests`` has game_id, league_id, game_date and both teams; games without a date get no forecast. ``n_known`` counts
    the league's games behind the ratings. One task goes through a league, whose history it holds.
    """
    asked = requests.where("game_date is not null").select(
        "game_id", F.col("game_date").alias("morning"), F.lit(None).cast("boolean").alias("gained"), *_GAME[:4], *[F.lit(None).cast("int").alias(c) for c in _GAME[4:]]
    )
    wanted = asked.groupBy("league_id").agg(F.max("morning").alias("last"))
    heard = changes.join(wanted, "league_id").where("morning <= last").select(asked.columns)
    # On a morning, the games that no longer hold come first, then the new ones, then the requests.
    order = ["league_id", "morning", F.asc_nulls_last("gained"), "game_id"]
    return heard.unionByName(asked).repartition("league_id").sortWithinPartitions(*order).mapInArrow(_forecast, FORECAST)


def calibration_by_month(forecasts: DataFrame) -> DataFrame:
    """Per league and month, whether results follow the forecasts ``p_live`` of ``home_win``.

    ``expected_log_loss`` is the log loss of forecasts that hold exactly what they promise. ``z`` is the surplus of home wins in
    standard deviations.
    """
    p, y = F.col("p_live"), F.col("home_win")
    return forecasts.groupBy("league_id", F.trunc("game_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_p"),
        F.avg(y).alias("observed"),
        F.avg(scoring.log_loss_term("home_win", "p_live")).alias("log_loss"),
        F.avg(scoring.entropy(p)).alias("expected_log_loss"),
        (F.sum(y - p) / F.sqrt(F.sum(p * (1 - p)))).alias("z"),
    )
