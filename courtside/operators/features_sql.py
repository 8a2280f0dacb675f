"""Reference SQL (DuckDB dialect) for the game and feature operators.

Each constant is a complete query over the delivered tables, registered as views under their
own names. They restate the operators' results in plain SQL, in a different form where that
proves a rewrite (window ``row_number`` for settling, separate win and loss aggregates joined
back together for the records), and the tests compare both.
"""

# Valid games: latest delivery per game, normalised venue, every check passed.
VALID_GAMES_CTE = """
latest_rows AS (
  SELECT * FROM (
    SELECT g.*, row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) AS rn
    FROM game_results g) WHERE rn = 1),
normalised AS (
  SELECT game_id, league_id, season, day_num, w_team_id, w_score, l_team_id, l_score,
         CASE WHEN upper(trim(w_loc)) IN ('H', 'A', 'N') THEN upper(trim(w_loc)) END AS w_loc,
         num_ot, loaded_at
  FROM latest_rows),
valid_games AS (
  SELECT n.* FROM normalised n
  JOIN league_teams tw ON tw.team_id = n.w_team_id AND tw.league_id = n.league_id
  JOIN league_teams tl ON tl.team_id = n.l_team_id AND tl.league_id = n.league_id
  WHERE n.day_num IS NOT NULL AND n.w_score > n.l_score AND n.w_team_id <> n.l_team_id)
"""

# Both sides of every valid game.
TEAM_GAMES_CTE = VALID_GAMES_CTE + """,
team_games AS (
  SELECT game_id, w_team_id AS team_id, league_id, season, day_num, l_team_id AS opponent_id,
         1 AS won, w_score AS points_for, l_score AS points_against, w_loc AS venue,
         coalesce(w_loc = 'A', false) AS is_away, num_ot
  FROM valid_games
  UNION ALL
  SELECT game_id, l_team_id, league_id, season, day_num, w_team_id, 0, l_score, w_score,
         CASE w_loc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE w_loc END,
         coalesce(w_loc = 'H', false), num_ot
  FROM valid_games)
"""

CLEAN_GAME_RESULTS_SQL = "WITH " + VALID_GAMES_CTE + " SELECT * FROM valid_games"

TEAM_GAMES_SQL = "WITH " + TEAM_GAMES_CTE + " SELECT * FROM team_games"

# Records the long way: a win aggregate and a loss aggregate, full-outer-joined and re-weighted.
SEASON_RECORDS_SQL = "WITH " + TEAM_GAMES_CTE + """,
wins AS (
  SELECT league_id, season, team_id, count(*) AS n, sum(points_for) AS pf, sum(points_against) AS pa
  FROM team_games WHERE won = 1 GROUP BY ALL),
losses AS (
  SELECT league_id, season, team_id, count(*) AS n, sum(points_for) AS pf, sum(points_against) AS pa
  FROM team_games WHERE won = 0 GROUP BY ALL)
SELECT coalesce(w.league_id, l.league_id) AS league_id, coalesce(w.season, l.season) AS season,
       coalesce(w.team_id, l.team_id) AS team_id,
       CAST(coalesce(w.n, 0) AS BIGINT) AS wins, CAST(coalesce(l.n, 0) AS BIGINT) AS losses,
       CAST(coalesce(w.n, 0) + coalesce(l.n, 0) AS BIGINT) AS games,
       coalesce(w.n, 0) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS win_pct,
       (coalesce(w.pf, 0) + coalesce(l.pf, 0)) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS avg_pts_scored,
       (coalesce(w.pa, 0) + coalesce(l.pa, 0)) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS avg_pts_allowed,
       (coalesce(w.pf, 0) + coalesce(l.pf, 0) - coalesce(w.pa, 0) - coalesce(l.pa, 0))
         / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS avg_margin
FROM wins w FULL OUTER JOIN losses l
  ON w.league_id = l.league_id AND w.season = l.season AND w.team_id = l.team_id
"""

AWAY_RECORDS_SQL = "WITH " + VALID_GAMES_CTE + """,
away_wins AS (SELECT league_id, season, w_team_id AS team_id, count(*) AS n
              FROM valid_games WHERE w_loc = 'A' GROUP BY ALL),
away_losses AS (SELECT league_id, season, l_team_id AS team_id, count(*) AS n
                FROM valid_games WHERE w_loc = 'H' GROUP BY ALL)
SELECT coalesce(w.league_id, l.league_id) AS league_id, coalesce(w.season, l.season) AS season,
       coalesce(w.team_id, l.team_id) AS team_id,
       CAST(coalesce(w.n, 0) + coalesce(l.n, 0) AS BIGINT) AS away_games,
       CAST(coalesce(w.n, 0) AS BIGINT) AS away_wins,
       coalesce(w.n, 0) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS away_win_pct
FROM away_wins w FULL OUTER JOIN away_losses l
  ON w.league_id = l.league_id AND w.season = l.season AND w.team_id = l.team_id
"""

_BOX = ("fgm", "fga", "fgm3", "fga3", "ftm", "fta", "or", "dr", "ast", "to", "stl", "blk", "pf")

BOX_SCORE_FEATURES_SQL = "WITH " + VALID_GAMES_CTE + """,
lines AS (SELECT DISTINCT * FROM box_scores WHERE game_id IN (SELECT game_id FROM valid_games)),
sides AS (
  SELECT league_id, season, w_team_id AS team_id, """ + ", ".join(f'w_{s} AS "{s}"' for s in _BOX) + """
  FROM lines
  UNION ALL
  SELECT league_id, season, l_team_id, """ + ", ".join(f"l_{s}" for s in _BOX) + """
  FROM lines),
means AS (
  SELECT league_id, season, team_id, CAST(count(*) AS BIGINT) AS box_games, """ + ", ".join(
    f'avg("{s}") AS avg_{s}' for s in _BOX) + """
  FROM sides GROUP BY ALL)
SELECT *,
  CASE WHEN avg_fga > 0 THEN avg_fgm / avg_fga ELSE 0.0 END AS fg_pct,
  CASE WHEN avg_fga3 > 0 THEN avg_fgm3 / avg_fga3 ELSE 0.0 END AS fg3_pct,
  CASE WHEN avg_fta > 0 THEN avg_ftm / avg_fta ELSE 0.0 END AS ft_pct,
  avg_or + avg_dr AS total_rebounds,
  CASE WHEN avg_to > 0 THEN avg_ast / avg_to ELSE 1.0 END AS ast_to_ratio
FROM means
"""

ORDINAL_CONSENSUS_SQL = """
SELECT league_id, season, team_id, avg(ordinal_rank) AS avg_ordinal_rank,
       min(ordinal_rank) AS best_ordinal_rank, CAST(count(*) AS BIGINT) AS ordinal_count
FROM (SELECT DISTINCT * FROM rank_snapshots)
GROUP BY ALL
"""

ROLLING_FORM_SQL = "WITH " + TEAM_GAMES_CTE + """
SELECT game_id, team_id, league_id, season, day_num,
  CAST(count(*) OVER w AS INT) AS recent_games,
  CAST(sum(won) OVER w AS INT) AS recent_wins,
  sum(won) OVER w / count(*) OVER w AS recent_form
FROM team_games
WINDOW w AS (PARTITION BY season, team_id ORDER BY day_num, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

LAST10_FORM_SQL = "WITH " + TEAM_GAMES_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY day_num DESC, game_id DESC) AS back
  FROM team_games)
SELECT league_id, season, team_id, avg(won) AS last10_win_pct
FROM numbered WHERE back <= 10 GROUP BY ALL
"""

PARSE_SEEDS_SQL = """
SELECT league_id, season, team_id, seed,
  CASE WHEN regexp_full_match(seed, '[A-Za-z][0-9]{2}[ab]?') THEN substr(seed, 1, 1) END AS seed_region,
  CASE WHEN regexp_full_match(seed, '[A-Za-z][0-9]{2}[ab]?') THEN CAST(substr(seed, 2, 2) AS INT) END AS seed_num,
  CASE WHEN regexp_full_match(seed, '[A-Za-z][0-9]{2}[ab]') THEN substr(seed, 4, 1) END AS play_in
FROM bracket_seeds
"""

TOP_TEAMS_PER_LEAGUE_SQL = "WITH " + TEAM_GAMES_CTE + """,
records AS (
  SELECT league_id, season, team_id, CAST(sum(won) AS BIGINT) AS wins,
         CAST(count(*) - sum(won) AS BIGINT) AS losses, avg(won) AS win_pct,
         avg(points_for - points_against) AS avg_margin
  FROM team_games WHERE season = 2026 GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY win_pct DESC, avg_margin DESC, team_id) AS rank
  FROM records)
SELECT r.league_id, CAST(r.rank AS INT) AS rank, r.team_id, t.team_name, r.wins, r.losses, r.win_pct, r.avg_margin
FROM ranked r LEFT JOIN league_teams t USING (team_id)
WHERE r.rank <= 10
"""
