"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

The landed tables are views named ``team_log``, ``player_log``, ``quotes``,
``home_flags``, ``teams`` and ``matchups``. Each constant is one self-contained
query; the shared CTE fragments below restate the cleaning rules so each query
is checkable on its own. The Elo replay is a recursive CTE holding one map of
ratings per league. These queries are tests of the Spark jobs, not part of them.
"""


def _date(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(substr({t}, 1, 10) AS DATE) "
        f"ELSE CAST(try_strptime({t}, '%b %d, %Y') AS DATE) END"
    )


def _ll(y: str, p: str, eps: str = "2.220446049250313e-16") -> str:
    q = f"least(greatest({p}, {eps}), 1 - {eps})"
    return f"-({y} * ln({q}) + (1 - {y}) * ln(1 - {q}))"


GAMES_CTE = f"""
tl_latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, team_id
      ORDER BY loaded_at DESC, pts DESC NULLS LAST, matchup DESC, game_date DESC, season DESC, league_id DESC) AS rn_,
      count(*) OVER (PARTITION BY game_id, team_id) AS n_copies
    FROM team_log) WHERE rn_ = 1
),
tl_sided AS (SELECT *, contains(matchup, '@') AS is_away FROM tl_latest),
tl_pairs AS (
  SELECT game_id,
         CAST(count(*) FILTER (WHERE NOT is_away) AS INTEGER) AS n_home,
         CAST(count(*) FILTER (WHERE is_away) AS INTEGER) AS n_away,
         min(league_id) AS any_league, min(season) AS any_season,
         CAST(sum(n_copies) - count(*) AS BIGINT) AS n_repeat_rows
  FROM tl_sided GROUP BY game_id
),
tl_status AS (
  SELECT p.*, h.team_id AS home_team_id, a.team_id AS away_team_id, h.pts AS home_pts, a.pts AS away_pts,
         h.game_date AS raw_date, h.season, h.league_id,
         CASE WHEN NOT (p.n_home = 1 AND p.n_away = 1) THEN 'unpaired'
              WHEN h.pts IS NULL OR a.pts IS NULL THEN 'missing_score'
              WHEN h.pts = a.pts THEN 'tie' ELSE 'ok' END AS status
  FROM tl_pairs p
  LEFT JOIN tl_sided h ON h.game_id = p.game_id AND NOT h.is_away AND p.n_home = 1 AND p.n_away = 1
  LEFT JOIN tl_sided a ON a.game_id = p.game_id AND a.is_away AND p.n_home = 1 AND p.n_away = 1
),
games AS (
  SELECT game_id, {_date('raw_date')} AS game_date, season, league_id, home_team_id, away_team_id,
         home_pts, away_pts, CAST(CASE WHEN home_pts > away_pts THEN 1 ELSE 0 END AS INTEGER) AS home_win
  FROM tl_status WHERE status = 'ok'
)"""

PLAYERS_CTE = f"""
players AS (
  SELECT game_id, {_date('game_date')} AS game_date, season, league_id, team_id, player_id, player_name,
         "min" AS minutes, pts, reb, ast, plus_minus
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, player_id
      ORDER BY loaded_at DESC, game_date DESC, season DESC, league_id DESC, team_id DESC, player_name DESC,
               "min" DESC NULLS LAST, pts DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST,
               plus_minus DESC NULLS LAST) AS rn_
    FROM player_log WHERE game_id IS NOT NULL AND player_id IS NOT NULL) WHERE rn_ = 1
)"""

ODDS_CTE = """
home AS (SELECT game_id, min(team_id) AS home_team_id FROM home_flags WHERE is_home = 't' GROUP BY game_id),
oriented AS (
  SELECT q.game_id, q.book_name, q.quoted_at,
         CASE WHEN q.team_id = h.home_team_id THEN q.price1 ELSE q.price2 END AS home_price,
         CASE WHEN q.team_id = h.home_team_id THEN q.price2 ELSE q.price1 END AS away_price
  FROM quotes q JOIN home h ON h.game_id = q.game_id
  WHERE q.price1 IS NOT NULL AND q.price2 IS NOT NULL AND abs(q.price1) >= 100 AND abs(q.price2) >= 100
),
quote_probs AS (
  SELECT *,
    CASE WHEN home_price < 0 THEN -home_price / (-home_price + 100.0::DOUBLE) ELSE 100.0::DOUBLE / (home_price + 100.0::DOUBLE) END AS p_home_raw,
    CASE WHEN away_price < 0 THEN -away_price / (-away_price + 100.0::DOUBLE) ELSE 100.0::DOUBLE / (away_price + 100.0::DOUBLE) END AS p_away_raw
  FROM oriented
),
odds_raw AS (
  SELECT game_id, avg(p_home_raw) AS h, avg(p_away_raw) AS a, CAST(count(DISTINCT book_name) AS BIGINT) AS n_books
  FROM quote_probs GROUP BY game_id
),
odds AS (
  SELECT CASE WHEN length(CAST(game_id AS VARCHAR)) < 10 THEN lpad(CAST(game_id AS VARCHAR), 10, '0')
              ELSE CAST(game_id AS VARCHAR) END AS game_id,
         h / (h + a) AS market_p_home,
         CASE WHEN h > 0.5 THEN -100.0::DOUBLE * h / (1 - h) ELSE 100.0::DOUBLE * (1 - h) / h END AS home_ml,
         CASE WHEN a > 0.5 THEN -100.0::DOUBLE * a / (1 - a) ELSE 100.0::DOUBLE * (1 - a) / a END AS away_ml,
         n_books
  FROM odds_raw
)"""

FORM_CTE = """
team_long AS (
  SELECT game_id, game_date, season, league_id, home_team_id AS team_id, home_pts AS pts_for, away_pts AS pts_against,
         home_win AS won, true AS is_home, home_pts - away_pts AS point_diff FROM games
  UNION ALL
  SELECT game_id, game_date, season, league_id, away_team_id, away_pts, home_pts, 1 - home_win, false,
         away_pts - home_pts FROM games
),
team_form AS (
  SELECT game_id, team_id, season, game_date, is_home,
    CAST(game_date - lag(game_date) OVER w AS INTEGER) AS rest_days,
    CAST(count(*) OVER (PARTITION BY team_id, season ORDER BY game_date
         RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS DOUBLE) AS games_last_7,
    avg(point_diff) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS roll_pdiff_5,
    avg(point_diff) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS roll_pdiff_10,
    avg(won) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS win_pct_std
  FROM team_long
  WINDOW w AS (PARTITION BY team_id, season ORDER BY game_date, game_id)
),
team_form2 AS (
  SELECT *, CASE WHEN rest_days IS NULL THEN NULL WHEN rest_days = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS is_b2b
  FROM team_form
),
feature_table AS (
  SELECT g.*,
    h.rest_days AS home_rest_days, h.is_b2b AS home_is_b2b, h.games_last_7 AS home_games_last_7,
    h.roll_pdiff_5 AS home_roll_pdiff_5, h.roll_pdiff_10 AS home_roll_pdiff_10, h.win_pct_std AS home_win_pct_std,
    a.rest_days AS away_rest_days, a.is_b2b AS away_is_b2b, a.games_last_7 AS away_games_last_7,
    a.roll_pdiff_5 AS away_roll_pdiff_5, a.roll_pdiff_10 AS away_roll_pdiff_10, a.win_pct_std AS away_win_pct_std
  FROM games g
  LEFT JOIN team_form2 h ON h.game_id = g.game_id AND h.is_home
  LEFT JOIN team_form2 a ON a.game_id = g.game_id AND NOT a.is_home
)"""

ROSTER_CTE = """
player_ratings AS (
  SELECT game_id, player_id, team_id, game_date, season, minutes,
         CASE WHEN count(plus_minus) OVER pw >= 5 THEN avg(plus_minus) OVER pw END AS rating
  FROM players
  WINDOW pw AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
lineups AS (
  SELECT team_id, game_id, max(game_date) AS game_date, max(season) AS season,
         sum(rating * minutes) / sum(minutes) AS lineup_strength
  FROM player_ratings WHERE rating IS NOT NULL AND minutes > 0 GROUP BY team_id, game_id
),
prev_lineup AS (
  SELECT team_id, game_id,
         lag(lineup_strength) OVER (PARTITION BY team_id, season ORDER BY game_date, game_id) AS roster_strength
  FROM lineups
),
roster_features AS (
  SELECT g.game_id, h.roster_strength AS home_roster_strength, a.roster_strength AS away_roster_strength
  FROM games g
  LEFT JOIN prev_lineup h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
  LEFT JOIN prev_lineup a ON a.game_id = g.game_id AND a.team_id = g.away_team_id
)"""


def _elo_cte(home_adv: str = "60.0", use_mov: bool = True) -> str:
    mult = (
        "CASE WHEN margin IS NULL OR margin <= 0 THEN 1.0::DOUBLE "
        "ELSE power(margin + 3.0, 0.8) / (7.5 + 0.006 * d) END"
        if use_mov
        else "1.0::DOUBLE"
    )
    return f"""
elo_in AS (
  SELECT league_id, game_id, season, home_team_id, away_team_id, home_win,
         CAST(abs(home_pts - away_pts) AS DOUBLE) AS margin,
         row_number() OVER (PARTITION BY league_id ORDER BY game_date, game_id) AS step
  FROM games
),
ledger AS (
  SELECT league_id, CAST(0 AS BIGINT) AS step, MAP {{}}::MAP(BIGINT, DOUBLE) AS rt, NULL::VARCHAR AS game_id,
         NULL::BIGINT AS home_team_id, NULL::BIGINT AS away_team_id,
         NULL::DOUBLE AS home_elo, NULL::DOUBLE AS away_elo, NULL::DOUBLE AS expected,
         NULL::DOUBLE AS multiplier, NULL::DOUBLE AS change
  FROM (SELECT DISTINCT league_id FROM games)
  UNION ALL
  SELECT league_id, step,
         map_concat(rt, MAP {{home_team_id: home_elo + change, away_team_id: away_elo - change}}) AS rt,
         game_id, home_team_id, away_team_id, home_elo, away_elo, expected, multiplier, change
  FROM (
    SELECT *, 20.0 * multiplier * (home_win - expected) AS change FROM (
      SELECT *, {mult} AS multiplier FROM (
        SELECT *, 1.0 / (1.0 + power(10.0, (away_elo - (home_elo + {home_adv})) / 400.0)) AS expected,
               CASE WHEN home_win = 1 THEN (home_elo + {home_adv}) - away_elo
                    ELSE away_elo - (home_elo + {home_adv}) END AS d
        FROM (
          SELECT r.league_id, g.step, r.rt, g.game_id, g.home_team_id, g.away_team_id, g.home_win, g.margin,
                 coalesce(r.rt[g.home_team_id], 1500.0) AS home_elo,
                 coalesce(r.rt[g.away_team_id], 1500.0) AS away_elo
          FROM ledger r JOIN elo_in g ON g.league_id = r.league_id AND g.step = r.step + 1
        )
      )
    )
  )
),
elo AS (
  SELECT game_id, league_id, home_team_id, away_team_id, home_elo, away_elo, expected, multiplier, change,
         home_elo + change AS home_elo_post, away_elo - change AS away_elo_post
  FROM ledger WHERE step > 0
)"""


FOLDS_CTE = """
seasons AS (SELECT season, row_number() OVER (ORDER BY season) AS i FROM (SELECT DISTINCT season FROM games)),
folds AS (
  SELECT CAST(t.i - 3 AS INTEGER) AS fold, t.season AS test_season, s.season,
         CASE WHEN s.i < t.i THEN 'train' ELSE 'test' END AS role
  FROM seasons t JOIN seasons s ON s.i <= t.i WHERE t.i > 3
),
elo_forecast AS (
  SELECT 'elo' AS model, e.game_id, g.season, g.home_win, e.expected AS p
  FROM elo e JOIN games g ON g.game_id = e.game_id
  WHERE g.season IN (SELECT test_season FROM folds)
),
base_rate_forecast AS (
  SELECT 'base_rate' AS model, g.game_id, g.season, g.home_win, r.p
  FROM games g JOIN (
    SELECT f.test_season, avg(g2.home_win) AS p FROM folds f JOIN games g2 ON g2.season = f.season
    WHERE f.role = 'train' GROUP BY f.test_season) r ON r.test_season = g.season
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts) + "\n"


INGEST_GAMES_SQL = _with(GAMES_CTE) + "SELECT * FROM games"

VALIDATE_GAMES_SQL = _with(GAMES_CTE) + """
SELECT any_league AS league_id, any_season AS season,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS n_games,
       CAST(count(*) FILTER (WHERE status = 'tie') AS BIGINT) AS n_ties,
       CAST(count(*) FILTER (WHERE status = 'missing_score') AS BIGINT) AS n_missing_score,
       CAST(count(*) FILTER (WHERE status = 'unpaired') AS BIGINT) AS n_unpaired,
       CAST(sum(n_repeat_rows) AS BIGINT) AS n_repeat_rows,
       count(*) FILTER (WHERE status = 'ok') <> 1230 AS short_season,
       count(*) FILTER (WHERE status = 'missing_score') = 0 AS ok
FROM tl_status GROUP BY any_league, any_season"""

UNPAIRED_GAMES_SQL = _with(GAMES_CTE) + """
SELECT game_id, any_league AS league_id, any_season AS season, n_home, n_away,
       CASE WHEN n_home = 0 AND n_away = 2 THEN 'neutral_site'
            WHEN n_home + n_away = 1 THEN 'missing_side' ELSE 'anomalous' END AS reason
FROM tl_status WHERE status = 'unpaired'"""

INGEST_PLAYERS_SQL = _with(PLAYERS_CTE) + "SELECT * FROM players"

VALIDATE_PLAYERS_SQL = """
SELECT league_id, season, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE player_id IS NULL) AS BIGINT) AS n_null_player_id,
       CAST(count(*) FILTER (WHERE game_id IS NULL) AS BIGINT) AS n_null_game_id,
       CAST(count(DISTINCT game_id) AS BIGINT) AS n_games,
       CASE WHEN count(DISTINCT game_id) > 0 THEN
         count(DISTINCT CASE WHEN game_id IS NOT NULL AND player_id IS NOT NULL THEN game_id || '|' || player_id END)
         / count(DISTINCT game_id) END AS rows_per_game,
       CASE WHEN count(DISTINCT game_id) > 0 THEN
         count(DISTINCT CASE WHEN game_id IS NOT NULL AND player_id IS NOT NULL THEN game_id || '|' || player_id END)
         / count(DISTINCT game_id) < 16 END AS low_coverage,
       count(*) FILTER (WHERE player_id IS NULL) = 0 AND count(*) FILTER (WHERE game_id IS NULL) = 0 AS ok
FROM player_log GROUP BY league_id, season"""

INGEST_ODDS_SQL = _with(ODDS_CTE) + "SELECT * FROM odds"

QUOTE_PROBABILITIES_SQL = _with(ODDS_CTE) + """
SELECT game_id, book_name, quoted_at, home_price, away_price, p_home_raw, p_away_raw,
       p_home_raw + p_away_raw - 1 AS overround
FROM quote_probs"""

JOIN_CARDINALITY_SQL = """
SELECT game_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT team_id) AS BIGINT) AS n_teams,
       list_sort(list_distinct(list(team_id))) AS teams, min(team_id) AS chosen
FROM home_flags WHERE is_home = 't' GROUP BY game_id HAVING count(DISTINCT team_id) > 1"""

MARKET_PAYOUTS_SQL = _with(ODDS_CTE) + """
SELECT game_id, home_ml, away_ml,
       CASE WHEN home_ml > 0 THEN home_ml / 100 ELSE 100 / -home_ml END AS home_profit,
       CASE WHEN away_ml > 0 THEN away_ml / 100 ELSE 100 / -away_ml END AS away_profit
FROM odds"""

ODDS_COVERAGE_SQL = _with(GAMES_CTE, ODDS_CTE) + """
SELECT CAST((SELECT count(*) FROM games) AS BIGINT) AS n_games,
       CAST((SELECT count(*) FROM games WHERE game_id IN (SELECT game_id FROM odds)) AS BIGINT) AS n_with_odds,
       CASE WHEN (SELECT count(*) FROM games) > 0 THEN
         (SELECT count(*) FROM games WHERE game_id IN (SELECT game_id FROM odds)) / (SELECT count(*) FROM games)
       END AS share,
       (SELECT avg(market_p_home) FROM odds) AS mean_market_p_home"""

SEASON_CALENDAR_SQL = _with(GAMES_CTE) + """
SELECT printf('%d-%02d', y, (y + 1) % 100) AS season, CAST(y AS INTEGER) AS start_year,
       printf('%d-%02d', y, (y + 1) % 100) IN ('2011-12', '2019-20', '2020-21') AS disrupted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_games
FROM range(2004, 2026) t(y)
LEFT JOIN (SELECT season, count(*) AS n FROM games GROUP BY season) c ON c.season = printf('%d-%02d', y, (y + 1) % 100)"""

INGEST_SUMMARY_SQL = _with(GAMES_CTE, PLAYERS_CTE) + """,
per AS (
  SELECT season, sum(ng) AS n_games, sum(np) AS n_player_rows FROM (
    SELECT season, count(*) AS ng, 0 AS np FROM games GROUP BY season
    UNION ALL SELECT season, 0, count(*) FROM players GROUP BY season) GROUP BY season
),
dp AS (SELECT season, count(DISTINCT player_id) AS n_players FROM players GROUP BY season)
SELECT per.season, CAST(n_games AS BIGINT) AS n_games, CAST(n_player_rows AS BIGINT) AS n_player_rows,
       CAST(coalesce(dp.n_players, 0) AS BIGINT) AS n_players,
       per.season IN ('2011-12', '2019-20', '2020-21') AS disrupted, CAST(NULL AS BIGINT) AS n_seasons
FROM per LEFT JOIN dp ON dp.season = per.season
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM games) AS BIGINT), CAST((SELECT count(*) FROM players) AS BIGINT),
       CAST((SELECT count(DISTINCT player_id) FROM players) AS BIGINT), NULL,
       CAST((SELECT count(*) FROM per) AS BIGINT)"""

TEAM_LONG_SQL = _with(GAMES_CTE, FORM_CTE) + "SELECT * FROM team_long"

TEAM_FORM_SQL = _with(GAMES_CTE, FORM_CTE) + """
SELECT game_id, team_id, season, game_date, rest_days, is_b2b, games_last_7, roll_pdiff_5, roll_pdiff_10, win_pct_std
FROM team_form2"""

FEATURE_TABLE_SQL = _with(GAMES_CTE, FORM_CTE) + "SELECT * FROM feature_table"

PLAYER_RATINGS_SQL = _with(PLAYERS_CTE, ROSTER_CTE.split(",\nlineups AS")[0]) + "SELECT * FROM player_ratings"

LINEUP_STRENGTH_SQL = _with(GAMES_CTE, PLAYERS_CTE, ROSTER_CTE) + "SELECT * FROM lineups"

ROSTER_FEATURES_SQL = _with(GAMES_CTE, PLAYERS_CTE, ROSTER_CTE) + "SELECT * FROM roster_features"

CURRENT_ROSTER_SQL = _with(GAMES_CTE, PLAYERS_CTE, ROSTER_CTE) + """
SELECT team_id, lineup_strength, game_date, game_id FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) AS rn FROM lineups
) WHERE rn = 1"""

ELO_CTE = _elo_cte()

ELO_PREGAME_SQL = _with(GAMES_CTE, ELO_CTE) + "SELECT game_id, league_id, home_elo, away_elo FROM elo"

ELO_WIN_LOSS_SQL = _with(GAMES_CTE, _elo_cte(use_mov=False)) + "SELECT game_id, league_id, home_elo, away_elo FROM elo"

ELO_UPDATE_LEDGER_SQL = _with(GAMES_CTE, ELO_CTE) + """
SELECT game_id, league_id, home_elo, away_elo, expected, multiplier, change, home_elo_post, away_elo_post FROM elo"""

ELO_FINAL_SQL = _with(GAMES_CTE, ELO_CTE) + """,
sides AS (
  SELECT e.home_team_id AS team_id, e.league_id, e.home_elo_post AS elo, g.game_date, g.game_id
  FROM elo e JOIN games g USING (game_id)
  UNION ALL
  SELECT e.away_team_id, e.league_id, e.away_elo_post, g.game_date, g.game_id FROM elo e JOIN games g USING (game_id)
)
SELECT team_id, league_id, elo, n_games FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY team_id) AS BIGINT) AS n_games FROM sides
) WHERE rn = 1"""

RATING_FORECASTS_SQL = _with(GAMES_CTE, ELO_CTE) + """
SELECT game_id, home_elo, away_elo, 1.0 / (1.0 + power(10.0, (away_elo - (home_elo + 60.0)) / 400.0)) AS p_home FROM elo"""

SEASON_FOLDS_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + "SELECT * FROM folds"

ELO_FORECAST_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + "SELECT * FROM elo_forecast"

BASE_RATE_FORECAST_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + "SELECT * FROM base_rate_forecast"


def _scores(src: str, group: str) -> str:
    return f"""SELECT {group}, CAST(count(*) AS BIGINT) AS n, avg({_ll('home_win', 'p')}) AS log_loss,
       avg((p - home_win) * (p - home_win)) AS brier,
       avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = home_win THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {src}"""


SCORE_FORECASTS_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + _scores(
    "(SELECT * FROM elo_forecast UNION ALL SELECT * FROM base_rate_forecast)", "model"
) + " GROUP BY model"

_B = "least(greatest(b, 2.220446049250313e-16), 1 - 2.220446049250313e-16)"

FOLD_SCORES_TAIL = f""",
s AS (
  SELECT season AS test_season, count(*) AS n, avg({_ll('home_win', 'p')}) AS log_loss,
         avg((p - home_win) * (p - home_win)) AS brier,
         avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = home_win THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg(home_win) AS b
  FROM elo_forecast GROUP BY season
  UNION ALL
  SELECT NULL, count(*), avg({_ll('home_win', 'p')}), avg((p - home_win) * (p - home_win)),
         avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = home_win THEN 1.0 ELSE 0.0 END), avg(home_win)
  FROM elo_forecast
)
SELECT test_season, CAST(n AS BIGINT) AS n, log_loss, brier, accuracy,
       -(b * ln({_B}) + (1 - b) * ln(1 - {_B})) AS base_rate_log_loss,
       log_loss < -(b * ln({_B}) + (1 - b) * ln(1 - {_B})) AS beats_base_rate
FROM s"""

FOLD_SCORES_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + FOLD_SCORES_TAIL

BASELINE_SCORES_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + f""",
b AS (SELECT count(*) AS n, avg(home_win) AS b FROM elo_forecast)
SELECT 'coin' AS name, CAST(n AS BIGINT) AS n, ln(2.0) AS log_loss, 0.25 AS brier, 1 - b AS accuracy FROM b
UNION ALL
SELECT 'base_rate', CAST(n AS BIGINT), -(b * ln({_B}) + (1 - b) * ln(1 - {_B})), b * (1 - b),
       CASE WHEN b > 0.5 THEN b ELSE 1 - b END FROM b
UNION ALL
SELECT 'model', CAST(count(*) AS BIGINT), avg({_ll('home_win', 'p')}), avg((p - home_win) * (p - home_win)),
       avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = home_win THEN 1.0 ELSE 0.0 END) FROM elo_forecast"""

DATA_HORIZON_SQL = _with(GAMES_CTE) + """
SELECT max(game_date) AS last_date, max(season) AS last_season, list_sort(list_distinct(list(season))) AS seasons,
       CAST(count(*) AS BIGINT) AS n_games FROM games"""

ACTIVE_TEAMS_SQL = _with(GAMES_CTE) + """,
ids AS (
  SELECT home_team_id AS team_id FROM games WHERE season = (SELECT max(season) FROM games)
  UNION SELECT away_team_id FROM games WHERE season = (SELECT max(season) FROM games)
),
named AS (SELECT i.team_id, coalesce(t.full_name, CAST(i.team_id AS VARCHAR)) AS name
          FROM ids i LEFT JOIN teams t ON t.team_id = i.team_id)
SELECT team_id, name, CAST(row_number() OVER (ORDER BY name, team_id) AS INTEGER) AS rank FROM named"""

GRADED_CTE = """
graded AS (
  SELECT f.game_id, f.season, g.game_date,
         coalesce(th.full_name, CAST(g.home_team_id AS VARCHAR)) AS home,
         coalesce(ta.full_name, CAST(g.away_team_id AS VARCHAR)) AS away,
         g.home_pts, g.away_pts, f.home_win, f.p AS p_home,
         CASE WHEN f.p >= 0.5 THEN 1 ELSE 0 END AS pred_home_win,
         CASE WHEN (CASE WHEN f.p >= 0.5 THEN 1 ELSE 0 END) = f.home_win THEN 1 ELSE 0 END AS correct,
         abs(f.p - 0.5) * 2 AS confidence
  FROM elo_forecast f LEFT JOIN games g ON g.game_id = f.game_id
  LEFT JOIN teams th ON th.team_id = g.home_team_id
  LEFT JOIN teams ta ON ta.team_id = g.away_team_id
)"""

GRADE_PREDICTIONS_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, GRADED_CTE) + """
SELECT game_id, season, game_date, home, away, home_pts, away_pts, home_win, p_home,
       CAST(pred_home_win AS INTEGER) AS pred_home_win, CAST(correct AS INTEGER) AS correct, confidence FROM graded"""

SEASON_REPORT_CARD_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, GRADED_CTE) + f"""
SELECT season, CAST(count(*) AS BIGINT) AS games, avg(correct) AS accuracy,
       avg({_ll('home_win', 'p_home', '1e-15')}) AS log_loss,
       CAST(count(*) FILTER (WHERE confidence >= 0.3) AS BIGINT) AS n_confident,
       avg(correct) FILTER (WHERE confidence >= 0.3) AS confident_accuracy
FROM graded GROUP BY season"""

GAME_RECEIPTS_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, GRADED_CTE) + """
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY game_date, game_id) AS INTEGER) AS rank,
       game_id, game_date, home || ' ' || home_pts || '–' || away_pts || ' ' || away AS result,
       p_home * 100 AS pct, CASE WHEN home_win = 1 THEN 'Home won' ELSE 'Away won' END AS actual,
       CASE WHEN correct = 1 THEN '✓' ELSE '✗' END AS mark
FROM graded"""

CONFIDENT_HITS_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, GRADED_CTE) + """
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY confidence DESC, game_id) AS INTEGER) AS rank,
       game_id, game_date, home, away, p_home, confidence
FROM graded WHERE confidence >= 0.3 AND correct = 1"""

WORST_MISSES_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, GRADED_CTE) + """
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY abs(home_win - p_home) DESC, game_id) AS INTEGER) AS rank,
       game_id, game_date, home, away, p_home, home_win, abs(home_win - p_home) AS surprise
FROM graded"""

RELIABILITY_UNIFORM_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + """
SELECT season, CAST(greatest(least(floor(p * 10), 9), 0) AS INTEGER) AS bucket, avg(p) AS predicted,
       avg(home_win) AS actual, CAST(count(*) AS BIGINT) AS games
FROM elo_forecast GROUP BY 1, 2"""

RELIABILITY_QUANTILE_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + """,
e AS (SELECT quantile_cont(p, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges FROM elo_forecast),
binned AS (
  SELECT f.*, CAST(len(list_filter(e.inner_edges, lambda x: x < f.p)) AS INTEGER) AS bin FROM elo_forecast f, e
)
SELECT bin, avg(p) AS mean_p, avg(home_win) AS observed, CAST(count(*) AS BIGINT) AS n FROM binned GROUP BY bin"""

MARKET_OVERLAP_CTE = """
overlap AS (
  SELECT f.game_id, f.season, f.home_win, f.p, o.market_p_home, o.home_ml, o.away_ml, o.n_books
  FROM elo_forecast f JOIN odds o ON o.game_id = f.game_id
)"""

MARKET_OVERLAP_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, ODDS_CTE, MARKET_OVERLAP_CTE) + "SELECT * FROM overlap"

BETS_CTE = """
thresholds AS (SELECT unnest([0.0, 0.02, 0.05, 0.08, 0.10])::DOUBLE AS edge_threshold),
bets AS (
  SELECT t.edge_threshold, o.*,
         CASE WHEN o.p - o.market_p_home > t.edge_threshold THEN 'home'
              WHEN (1 - o.p) - (1 - o.market_p_home) > t.edge_threshold THEN 'away' END AS side
  FROM thresholds t, overlap o
),
placed AS (
  SELECT *, CASE WHEN side = 'home' THEN p - market_p_home ELSE (1 - p) - (1 - market_p_home) END AS edge,
         CASE WHEN side = 'home' THEN home_win ELSE 1 - home_win END AS won,
         CASE WHEN side = 'home' THEN home_ml ELSE away_ml END AS line
  FROM bets WHERE side IS NOT NULL
),
profits AS (
  SELECT *, CASE WHEN won = 1 THEN (CASE WHEN line > 0 THEN line / 100 ELSE 100 / -line END) ELSE -1.0 END AS profit
  FROM placed
),
sweep AS (
  SELECT t.edge_threshold,
         CAST((SELECT count(*) FROM overlap) AS BIGINT) AS n_games,
         CAST(count(pr.game_id) AS BIGINT) AS n_bets,
         CASE WHEN (SELECT count(*) FROM overlap) > 0 THEN count(pr.game_id) / (SELECT count(*) FROM overlap) END AS bet_rate,
         avg(pr.won) AS win_rate,
         coalesce(sum(pr.profit), 0.0) AS total_profit,
         CAST(count(pr.game_id) AS DOUBLE) AS total_staked,
         CASE WHEN count(pr.game_id) > 0 THEN sum(pr.profit) / count(pr.game_id) END AS roi
  FROM thresholds t LEFT JOIN profits pr ON pr.edge_threshold = t.edge_threshold
  GROUP BY t.edge_threshold
)"""

BET_LEDGER_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, ODDS_CTE, MARKET_OVERLAP_CTE, BETS_CTE) + """
SELECT game_id, side, edge, CAST(won AS INTEGER) AS won, profit FROM profits WHERE edge_threshold = 0.0"""

EDGE_SWEEP_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, ODDS_CTE, MARKET_OVERLAP_CTE, BETS_CTE) + "SELECT * FROM sweep"

BET_SUMMARY_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, ODDS_CTE, MARKET_OVERLAP_CTE, BETS_CTE) + (
    "SELECT * FROM sweep WHERE edge_threshold = 0.0"
)

MODEL_VS_MARKET_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, ODDS_CTE, MARKET_OVERLAP_CTE) + f"""
SELECT CAST(count(*) AS BIGINT) AS n, avg({_ll('home_win', 'p')}) AS model_log_loss,
       avg({_ll('home_win', 'market_p_home')}) AS market_log_loss,
       avg({_ll('home_win', 'market_p_home')}) < avg({_ll('home_win', 'p')}) AS market_better
FROM overlap"""

TIME_HOLDOUT_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE) + """,
tr AS (
  SELECT f.test_season, g.game_id,
         row_number() OVER (PARTITION BY f.test_season ORDER BY g.game_date, g.game_id) AS pos,
         count(*) OVER (PARTITION BY f.test_season) AS n
  FROM folds f JOIN games g ON g.season = f.season WHERE f.role = 'train'
)
SELECT test_season, game_id, CASE WHEN pos <= floor(n * (1 - 0.2)) THEN 'fit' ELSE 'calibrate' END AS role FROM tr"""


def _batches(table: str, n_batches: int = 4) -> str:
    """Landing batches at even cuts; each league-season is cleaned in the first batch that has rows of it.

    A batch cleans every row it holds whose id also appears among the rows of the
    league-seasons it stores, and keeps only those league-seasons' results.
    """
    return f"""
bounds AS (SELECT epoch_us(min(loaded_at)) AS lo, epoch_us(max(loaded_at)) AS hi FROM {table}),
cuts AS (SELECT lo + ((hi - lo) * i) // {n_batches} AS cut FROM bounds, range(1, {n_batches + 1}) t(i)),
first_cut AS (
  SELECT f.league_id, f.season, min(c.cut) AS cut
  FROM (SELECT league_id, season, min(epoch_us(loaded_at)) AS first_us FROM {table} GROUP BY 1, 2) f
  JOIN cuts c ON c.cut >= f.first_us GROUP BY 1, 2
),
batch_ids AS (
  SELECT DISTINCT f.cut, t.game_id FROM {table} t
  JOIN first_cut f ON t.league_id = f.league_id AND t.season = f.season
  WHERE epoch_us(t.loaded_at) <= f.cut
),
batch_rows AS (
  SELECT b.cut, t.* FROM {table} t JOIN batch_ids b ON t.game_id = b.game_id
  WHERE epoch_us(t.loaded_at) <= b.cut
)"""


RESUME_INGEST_SQL = _with(
    _batches("team_log"),
    GAMES_CTE.replace("FROM team_log", "FROM batch_rows")
    .replace("PARTITION BY game_id, team_id", "PARTITION BY cut, game_id, team_id")
    .replace("SELECT game_id,\n         CAST(count(*)", "SELECT cut, game_id,\n         CAST(count(*)")
    .replace("FROM tl_sided GROUP BY game_id", "FROM tl_sided GROUP BY cut, game_id")
    .replace("ON h.game_id = p.game_id AND", "ON h.game_id = p.game_id AND h.cut = p.cut AND")
    .replace("ON a.game_id = p.game_id AND", "ON a.game_id = p.game_id AND a.cut = p.cut AND")
    .replace("games AS (\n  SELECT game_id,", "games AS (\n  SELECT cut, game_id,"),
) + """SELECT g.game_id, g.game_date, g.season, g.league_id, g.home_team_id, g.away_team_id, g.home_pts, g.away_pts,
       g.home_win
FROM games g JOIN first_cut f ON f.league_id = g.league_id AND f.season = g.season AND f.cut = g.cut"""

RESUME_PLAYER_INGEST_SQL = _with(
    _batches("player_log"),
    PLAYERS_CTE.replace("FROM player_log", "FROM batch_rows")
    .replace("PARTITION BY game_id, player_id", "PARTITION BY cut, game_id, player_id")
    .replace("SELECT game_id, ", "SELECT cut, game_id, ", 1),
) + """SELECT p.game_id, p.game_date, p.season, p.league_id, p.team_id, p.player_id, p.player_name, p.minutes, p.pts,
       p.reb, p.ast, p.plus_minus
FROM players p JOIN first_cut f ON f.league_id = p.league_id AND f.season = p.season AND f.cut = p.cut"""

_FRAME_FEATURES = [
    "home_elo", "away_elo",
    "home_rest_days", "home_is_b2b", "home_games_last_7", "home_roll_pdiff_5", "home_roll_pdiff_10", "home_win_pct_std",
    "away_rest_days", "away_is_b2b", "away_games_last_7", "away_roll_pdiff_5", "away_roll_pdiff_10", "away_win_pct_std",
    "home_roster_strength", "away_roster_strength",
]

MODEL_FRAME_CTE = """
model_frame AS (
  SELECT f.game_id, f.game_date, f.season, f.league_id, f.home_team_id, f.away_team_id, f.home_pts, f.away_pts,
         f.home_win, e.home_elo, e.away_elo,
         f.home_rest_days, f.home_is_b2b, f.home_games_last_7, f.home_roll_pdiff_5, f.home_roll_pdiff_10,
         f.home_win_pct_std,
         f.away_rest_days, f.away_is_b2b, f.away_games_last_7, f.away_roll_pdiff_5, f.away_roll_pdiff_10,
         f.away_win_pct_std,
         r.home_roster_strength, r.away_roster_strength
  FROM feature_table f
  LEFT JOIN elo e ON e.game_id = f.game_id
  LEFT JOIN roster_features r ON r.game_id = f.game_id
)"""

MODEL_FRAME_SQL = _with(GAMES_CTE, FORM_CTE, PLAYERS_CTE, ROSTER_CTE, ELO_CTE, MODEL_FRAME_CTE) + (
    "SELECT * FROM model_frame"
)

PREPARE_FEATURES_SQL = _with(GAMES_CTE, FORM_CTE, PLAYERS_CTE, ROSTER_CTE, ELO_CTE, FOLDS_CTE, MODEL_FRAME_CTE) + f""",
frame_values AS (
  SELECT season, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FRAME_FEATURES)} FROM model_frame
),
vals AS (
  SELECT season, feature, value FROM frame_values
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_FRAME_FEATURES)}))
),
tr AS (SELECT f.test_season, v.feature, v.value FROM folds f JOIN vals v ON v.season = f.season WHERE f.role = 'train'),
med AS (
  SELECT test_season, feature, count(*) AS n_train, count(*) - count(value) AS n_missing, median(value) AS median
  FROM tr GROUP BY test_season, feature
)
SELECT m.test_season, m.feature, CAST(m.n_train AS BIGINT) AS n_train, CAST(m.n_missing AS BIGINT) AS n_missing,
       m.median,
       CASE WHEN m.median IS NULL THEN NULL ELSE avg(coalesce(t.value, m.median)) END AS mean,
       CASE WHEN m.median IS NULL THEN NULL ELSE stddev_pop(coalesce(t.value, m.median)) END AS std
FROM med m JOIN tr t ON t.test_season = m.test_season AND t.feature = m.feature
GROUP BY m.test_season, m.feature, m.n_train, m.n_missing, m.median"""

TEAM_STATES_CTE = """
sides AS (
  SELECT e.home_team_id AS team_id, e.home_elo_post AS elo, g.game_date, g.game_id
  FROM elo e JOIN games g USING (game_id)
  UNION ALL
  SELECT e.away_team_id, e.away_elo_post, g.game_date, g.game_id FROM elo e JOIN games g USING (game_id)
),
final AS (
  SELECT team_id, elo FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) AS rn FROM sides
  ) WHERE rn = 1
),
tl AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, CAST(game_id AS VARCHAR) DESC) AS rn
  FROM team_long
),
latest AS (SELECT team_id, season, game_date FROM tl WHERE rn = 1),
st AS (
  SELECT t.team_id,
         avg(t.point_diff) FILTER (WHERE t.rn <= 5) AS roll_pdiff_5,
         avg(t.point_diff) FILTER (WHERE t.rn <= 10) AS roll_pdiff_10,
         avg(t.won) FILTER (WHERE t.season = l.season) AS win_pct_std,
         l.season, l.game_date AS last_game_date
  FROM tl t JOIN latest l ON l.team_id = t.team_id
  GROUP BY t.team_id, l.season, l.game_date
),
team_states AS (
  SELECT st.team_id, f.elo, st.roll_pdiff_5, st.roll_pdiff_10, st.win_pct_std, st.season, st.last_game_date
  FROM st LEFT JOIN final f ON f.team_id = st.team_id
)"""

TEAM_STATES_SQL = _with(GAMES_CTE, FORM_CTE, ELO_CTE, TEAM_STATES_CTE) + "SELECT * FROM team_states"

CURRENT_ROSTER_CTE = """
current_roster AS (
  SELECT team_id, lineup_strength FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) AS rn FROM lineups
  ) WHERE rn = 1
)"""

MATCHUP_FEATURES_CTE = """
pairing AS (
  SELECT m.pairing_id, m.home_team_id, m.away_team_id, m.home_rest_days AS h_rest, m.away_rest_days AS a_rest,
         CASE WHEN m.home_team_id = m.away_team_id THEN 'same_team'
              WHEN h.team_id IS NULL OR a.team_id IS NULL THEN 'unknown_team' END AS reason,
         h.elo AS h_elo, h.roll_pdiff_5 AS h_r5, h.roll_pdiff_10 AS h_r10, h.win_pct_std AS h_w,
         a.elo AS a_elo, a.roll_pdiff_5 AS a_r5, a.roll_pdiff_10 AS a_r10, a.win_pct_std AS a_w,
         hr.lineup_strength AS h_roster, ar.lineup_strength AS a_roster
  FROM matchups m
  LEFT JOIN team_states h ON h.team_id = m.home_team_id
  LEFT JOIN team_states a ON a.team_id = m.away_team_id
  LEFT JOIN current_roster hr ON hr.team_id = m.home_team_id
  LEFT JOIN current_roster ar ON ar.team_id = m.away_team_id
),
matchup_features AS (
  SELECT pairing_id, home_team_id, away_team_id, reason,
    CASE WHEN reason IS NULL THEN h_elo END AS home_elo,
    CASE WHEN reason IS NULL THEN a_elo END AS away_elo,
    CASE WHEN reason IS NULL THEN CAST(coalesce(h_rest, 2) AS INTEGER) END AS home_rest_days,
    CASE WHEN reason IS NULL THEN CASE WHEN coalesce(h_rest, 2) = 1 THEN 1.0 ELSE 0.0 END::DOUBLE END AS home_is_b2b,
    CASE WHEN reason IS NULL THEN 3.0::DOUBLE END AS home_games_last_7,
    CASE WHEN reason IS NULL THEN h_r5 END AS home_roll_pdiff_5,
    CASE WHEN reason IS NULL THEN h_r10 END AS home_roll_pdiff_10,
    CASE WHEN reason IS NULL THEN h_w END AS home_win_pct_std,
    CASE WHEN reason IS NULL THEN CAST(coalesce(a_rest, 2) AS INTEGER) END AS away_rest_days,
    CASE WHEN reason IS NULL THEN CASE WHEN coalesce(a_rest, 2) = 1 THEN 1.0 ELSE 0.0 END::DOUBLE END AS away_is_b2b,
    CASE WHEN reason IS NULL THEN 3.0::DOUBLE END AS away_games_last_7,
    CASE WHEN reason IS NULL THEN a_r5 END AS away_roll_pdiff_5,
    CASE WHEN reason IS NULL THEN a_r10 END AS away_roll_pdiff_10,
    CASE WHEN reason IS NULL THEN a_w END AS away_win_pct_std,
    CASE WHEN reason IS NULL THEN h_roster END AS home_roster_strength,
    CASE WHEN reason IS NULL THEN a_roster END AS away_roster_strength
  FROM pairing
)"""

_MATCHUP_BASE = _with(GAMES_CTE, FORM_CTE, PLAYERS_CTE, ROSTER_CTE, ELO_CTE, TEAM_STATES_CTE, CURRENT_ROSTER_CTE,
                      MATCHUP_FEATURES_CTE)

MATCHUP_FEATURES_SQL = _MATCHUP_BASE + "SELECT * FROM matchup_features"

MATCHUP_ELO_SQL = _MATCHUP_BASE + """
SELECT pairing_id, reason,
       CASE WHEN reason IS NULL THEN 1.0 / (1.0 + power(10.0, (away_elo - (home_elo + 60.0)) / 400.0)) END AS p_elo
FROM matchup_features"""

SWEEP_GRID = [0.0, 50.0, 60.0, 75.0, 100.0, 125.0]


def _sweep_elo(i: int, home_adv: float) -> str:
    """The win/loss Elo replay at one home bonus, with its CTE names suffixed by ``i``."""
    return (
        _elo_cte(home_adv=repr(home_adv), use_mov=False)
        .replace("elo_in AS (", f"elo_in_{i} AS (")
        .replace("JOIN elo_in g", f"JOIN elo_in_{i} g")
        .replace("ledger AS (", f"ledger_{i} AS (")
        .replace("FROM ledger r", f"FROM ledger_{i} r")
        .replace("FROM ledger WHERE", f"FROM ledger_{i} WHERE")
        .replace("\nelo AS (", f"\nelo_{i} AS (")
    )


ELO_SWEEP_SQL = _with(GAMES_CTE, *[_sweep_elo(i, x) for i, x in enumerate(SWEEP_GRID)]) + """,
last3 AS (SELECT season FROM (SELECT DISTINCT season FROM games) ORDER BY season DESC LIMIT 3),
sweep AS (
""" + "\n  UNION ALL\n".join(
    f"""  SELECT {x!r}::DOUBLE AS home_adv, g.home_win AS y,
         least(greatest(e.expected, 1e-15), 1 - 1e-15) AS q, e.expected AS p
  FROM elo_{i} e JOIN games g USING (game_id) WHERE g.season IN (SELECT season FROM last3)"""
    for i, x in enumerate(SWEEP_GRID)
) + """
),
scores AS (
  SELECT home_adv, CAST(count(*) AS BIGINT) AS n, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss,
         avg((p - y) * (p - y)) AS brier, avg(CASE WHEN (p > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM sweep GROUP BY home_adv
)
SELECT home_adv, n, log_loss, brier, accuracy,
       CAST(row_number() OVER (ORDER BY log_loss, home_adv) AS INTEGER) AS rank
FROM scores"""

CLOSING_LINE_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, ODDS_CTE) + """,
timely AS (
  SELECT f.*, q.book_name, q.quoted_at, q.p_home_raw, q.p_away_raw
  FROM elo_forecast f JOIN games g USING (game_id)
  JOIN quote_probs q ON f.game_id = CASE WHEN length(q.game_id::VARCHAR) < 10 THEN lpad(q.game_id::VARCHAR, 10, '0') ELSE q.game_id::VARCHAR END
  WHERE CAST(q.quoted_at AS DATE) <= g.game_date
),
ends AS (
  SELECT *, quoted_at = min(quoted_at) OVER w AS opens, quoted_at = max(quoted_at) OVER w AS closes
  FROM timely WINDOW w AS (PARTITION BY game_id, book_name)
),
market AS (
  SELECT game_id, season, home_win, p,
         avg(p_home_raw) FILTER (WHERE opens) AS oh, avg(p_away_raw) FILTER (WHERE opens) AS oa,
         avg(p_home_raw) FILTER (WHERE closes) AS ch, avg(p_away_raw) FILTER (WHERE closes) AS ca
  FROM ends GROUP BY game_id, season, home_win, p
),
bets AS (
  SELECT season, CASE WHEN p > oh / (oh + oa) THEN home_win WHEN p < oh / (oh + oa) THEN 1 - home_win END AS won,
         CASE WHEN p > oh / (oh + oa) THEN 1 / oh ELSE 1 / oa END AS odds,
         CASE WHEN p > oh / (oh + oa) THEN 1 / ch ELSE 1 / ca END AS last_odds
  FROM market
)
SELECT season AS test_season, count(*) AS n_games, count(won) AS n_bets, avg(won) AS win_rate,
       avg(CASE WHEN won = 1 THEN odds - 1 WHEN won = 0 THEN -1 END) AS roi,
       avg(CASE WHEN won IS NOT NULL THEN odds / last_odds - 1 END) AS mean_clv,
       avg(CASE WHEN won IS NOT NULL THEN CAST(odds / last_odds - 1 > 1e-9 AS INTEGER) END) AS beat_close
FROM bets GROUP BY GROUPING SETS ((season), ())"""

BOOKMAKER_SCORES_SQL = _with(GAMES_CTE, ODDS_CTE) + f""",
timely AS (
  SELECT g.game_id, g.home_win, lower(trim(q.book_name)) AS book, q.quoted_at, q.p_home_raw, q.p_away_raw
  FROM games g JOIN quote_probs q
    ON g.game_id = CASE WHEN length(q.game_id::VARCHAR) < 10 THEN lpad(q.game_id::VARCHAR, 10, '0') ELSE q.game_id::VARCHAR END
  WHERE CAST(q.quoted_at AS DATE) <= g.game_date
),
newest AS (SELECT *, quoted_at = max(quoted_at) OVER (PARTITION BY game_id, book) AS is_last FROM timely),
book_games AS (
  SELECT game_id, home_win, book, avg(p_home_raw) AS h, avg(p_away_raw) AS a FROM newest WHERE is_last GROUP BY ALL
),
forecasts AS (
  SELECT *, h / (h + a) AS p, avg(h / (h + a)) OVER (PARTITION BY game_id) AS market_p FROM book_games
),
scores AS (
  SELECT book, count(*) AS n_games, avg(h + a - 1) AS mean_margin, avg({_ll('home_win', 'p')}) AS log_loss,
         avg(power(p - home_win, 2)) AS brier, avg({_ll('home_win', 'market_p')}) AS market_log_loss
  FROM forecasts GROUP BY book
)
SELECT *, CAST(row_number() OVER (ORDER BY log_loss - market_log_loss, book) AS INTEGER) AS rank FROM scores"""

KELLY_BANKROLL_SQL = _with(GAMES_CTE, ELO_CTE, FOLDS_CTE, ODDS_CTE, MARKET_OVERLAP_CTE) + """,
payouts AS (
  SELECT o.game_id, g.league_id, g.game_date, o.home_win, o.p,
         CASE WHEN home_ml > 0 THEN home_ml / 100 ELSE 100 / -home_ml END AS hb,
         CASE WHEN away_ml > 0 THEN away_ml / 100 ELSE 100 / -away_ml END AS ab
  FROM overlap o JOIN games g USING (game_id)
),
shares AS (SELECT *, (p * hb - (1 - p)) / hb AS hs, ((1 - p) * ab - p) / ab AS aws FROM payouts),
bets AS (
  SELECT league_id, game_date, CASE WHEN hs >= aws THEN hb ELSE ab END AS b,
         CASE WHEN hs >= aws THEN home_win ELSE 1 - home_win END AS won,
         CASE WHEN greatest(hs, aws) > 0 THEN 0.25 * greatest(hs, aws) END AS share
  FROM shares
),
totals AS (SELECT *, greatest(1, sum(share) OVER (PARTITION BY league_id, game_date)) AS cut FROM bets),
days AS (
  SELECT league_id, game_date, count(share) AS n_bets, coalesce(sum(share / cut), 0) AS staked,
         1 + coalesce(sum(CASE WHEN won = 1 THEN share / cut * b ELSE -share / cut END), 0) AS growth
  FROM totals GROUP BY league_id, game_date
),
run AS (SELECT *, product(growth) OVER (PARTITION BY league_id ORDER BY game_date) AS bankroll FROM days)
SELECT league_id, game_date, n_bets, staked, bankroll,
       1 - bankroll / greatest(1, max(bankroll) OVER (PARTITION BY league_id ORDER BY game_date)) AS drawdown
FROM run"""

ORACLES = {
    "bookmaker_scores": BOOKMAKER_SCORES_SQL,
    "kelly_bankroll": KELLY_BANKROLL_SQL,
    "closing_line_report": CLOSING_LINE_SQL,
    "ingest_games": INGEST_GAMES_SQL,
    "validate_games": VALIDATE_GAMES_SQL,
    "unpaired_games": UNPAIRED_GAMES_SQL,
    "ingest_players": INGEST_PLAYERS_SQL,
    "validate_players": VALIDATE_PLAYERS_SQL,
    "ingest_odds": INGEST_ODDS_SQL,
    "quote_probabilities": QUOTE_PROBABILITIES_SQL,
    "join_cardinality": JOIN_CARDINALITY_SQL,
    "market_payouts": MARKET_PAYOUTS_SQL,
    "odds_coverage": ODDS_COVERAGE_SQL,
    "season_calendar": SEASON_CALENDAR_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "team_long": TEAM_LONG_SQL,
    "team_form": TEAM_FORM_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "player_ratings": PLAYER_RATINGS_SQL,
    "lineup_strength": LINEUP_STRENGTH_SQL,
    "roster_features": ROSTER_FEATURES_SQL,
    "current_roster": CURRENT_ROSTER_SQL,
    "elo_pregame": ELO_PREGAME_SQL,
    "elo_win_loss": ELO_WIN_LOSS_SQL,
    "elo_update_ledger": ELO_UPDATE_LEDGER_SQL,
    "elo_final": ELO_FINAL_SQL,
    "rating_forecasts": RATING_FORECASTS_SQL,
    "season_folds": SEASON_FOLDS_SQL,
    "elo_forecast": ELO_FORECAST_SQL,
    "base_rate_forecast": BASE_RATE_FORECAST_SQL,
    "score_forecasts": SCORE_FORECASTS_SQL,
    "fold_scores": FOLD_SCORES_SQL,
    "baseline_scores": BASELINE_SCORES_SQL,
    "data_horizon": DATA_HORIZON_SQL,
    "active_teams": ACTIVE_TEAMS_SQL,
    "grade_predictions": GRADE_PREDICTIONS_SQL,
    "season_report_card": SEASON_REPORT_CARD_SQL,
    "game_receipts": GAME_RECEIPTS_SQL,
    "confident_hits": CONFIDENT_HITS_SQL,
    "worst_misses": WORST_MISSES_SQL,
    "reliability_uniform": RELIABILITY_UNIFORM_SQL,
    "reliability_quantile": RELIABILITY_QUANTILE_SQL,
    "market_overlap": MARKET_OVERLAP_SQL,
    "bet_ledger": BET_LEDGER_SQL,
    "bet_summary": BET_SUMMARY_SQL,
    "edge_sweep": EDGE_SWEEP_SQL,
    "model_vs_market": MODEL_VS_MARKET_SQL,
    "time_holdout": TIME_HOLDOUT_SQL,
    "resume_ingest": RESUME_INGEST_SQL,
    "resume_player_ingest": RESUME_PLAYER_INGEST_SQL,
    "model_frame": MODEL_FRAME_SQL,
    "prepare_features": PREPARE_FEATURES_SQL,
    "team_states": TEAM_STATES_SQL,
    "matchup_features": MATCHUP_FEATURES_SQL,
    "matchup_elo": MATCHUP_ELO_SQL,
    "elo_sweep": ELO_SWEEP_SQL,
}
