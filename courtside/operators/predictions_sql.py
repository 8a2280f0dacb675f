"""Reference SQL (DuckDB dialect) for the seed baselines, stored-prediction views and brackets.

The ROC area here is the brute-force share of (positive, negative) pairs, ties counting half,
where the operators use a sorted cumulative count; both must agree.
"""

PARSED_SEEDS_CTE = """
parsed_seeds AS (
  SELECT league_id, season, team_id, seed,
    CASE WHEN regexp_full_match(seed, '[A-Za-z][0-9]{2}[ab]?') THEN substr(seed, 1, 1) END AS seed_region,
    CASE WHEN regexp_full_match(seed, '[A-Za-z][0-9]{2}[ab]?') THEN CAST(substr(seed, 2, 2) AS INT) END AS seed_num
  FROM bracket_seeds)
"""

SEED_GAMES_CTE = PARSED_SEEDS_CTE + """,
knockout AS (SELECT DISTINCT * FROM bracket_results),
matchups AS (
  SELECT game_id, league_id, season, least(w_team_id, l_team_id) AS team_a,
         greatest(w_team_id, l_team_id) AS team_b, CAST(w_team_id < l_team_id AS INT) AS team1_won
  FROM knockout),
seed_games AS (
  SELECT m.*, CAST(coalesce(sa.seed_num, 8) AS INT) AS seed_a, CAST(coalesce(sb.seed_num, 8) AS INT) AS seed_b,
         1.0 / (1.0 + exp(-0.15 * (coalesce(sb.seed_num, 8) - coalesce(sa.seed_num, 8)))) AS p
  FROM matchups m
  LEFT JOIN parsed_seeds sa ON sa.league_id = m.league_id AND sa.season = m.season AND sa.team_id = m.team_a
  LEFT JOIN parsed_seeds sb ON sb.league_id = m.league_id AND sb.season = m.season AND sb.team_id = m.team_b)
"""

SEED_BASELINE_PROBABILITIES_SQL = "WITH " + SEED_GAMES_CTE + " SELECT * FROM seed_games"

PREDICTION_SCORES_SQL = "WITH " + SEED_GAMES_CTE + """,
base AS (
  SELECT league_id, season, CAST(count(*) AS BIGINT) AS games,
    avg(-(team1_won * ln(least(greatest(p, 0.001), 0.999))
          + (1 - team1_won) * ln(1 - least(greatest(p, 0.001), 0.999)))) AS log_loss,
    avg(CASE WHEN CAST(p >= 0.5 AS INT) = team1_won THEN 1.0 ELSE 0.0 END) AS accuracy,
    avg((p - team1_won) * (p - team1_won)) AS brier
  FROM seed_games GROUP BY ALL),
pairs AS (
  SELECT pos.league_id, pos.season,
         sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS wins, count(*) AS n
  FROM seed_games pos JOIN seed_games neg
    ON pos.league_id = neg.league_id AND pos.season = neg.season AND pos.team1_won = 1 AND neg.team1_won = 0
  GROUP BY ALL)
SELECT b.*, p.wins / p.n AS auc
FROM base b LEFT JOIN pairs p ON p.league_id = b.league_id AND p.season = b.season
"""

CONSTANT_BASELINE_SCORES_SQL = """
WITH h AS (SELECT DISTINCT * FROM bracket_results WHERE season = 2025)
SELECT CAST(count(*) AS BIGINT) AS games,
  avg(-(CAST(w_team_id < l_team_id AS INT) * ln(0.5) + (1 - CAST(w_team_id < l_team_id AS INT)) * ln(0.5))) AS log_loss,
  0.5::DOUBLE AS accuracy, avg(power(0.5 - CAST(w_team_id < l_team_id AS INT), 2)) AS brier, 0.5::DOUBLE AS auc
FROM h
"""

PREDICTION_HISTOGRAM_SQL = "WITH " + SEED_GAMES_CTE + """,
v AS (SELECT p FROM seed_games WHERE season = 2025),
r AS (SELECT CASE WHEN min(p) = max(p) THEN min(p) - 0.5 ELSE min(p) END AS lo,
             CASE WHEN min(p) = max(p) THEN max(p) + 0.5 ELSE max(p) END AS hi FROM v),
b AS (SELECT CAST(k AS INT) AS bin, r.lo + k * (r.hi - r.lo) / 30 AS lo, r.lo + (k + 1) * (r.hi - r.lo) / 30 AS hi
      FROM r, range(30) t(k)),
placed AS (SELECT b.bin FROM v JOIN b ON v.p >= b.lo AND (v.p < b.hi OR b.bin = 29))
SELECT b.bin, b.lo, b.hi, CAST(count(placed.bin) AS BIGINT) AS n
FROM b LEFT JOIN placed ON placed.bin = b.bin GROUP BY ALL
"""

CALIBRATION_CURVE_SQL = "WITH " + SEED_GAMES_CTE + """,
v AS (SELECT least(greatest(p, 0.001), 0.999) AS p, team1_won FROM seed_games WHERE season = 2025)
SELECT CAST((p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT + (p > 0.5)::INT
            + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS INT) AS bin,
       avg(p) AS prob_pred, avg(team1_won::DOUBLE) AS prob_true, CAST(count(*) AS BIGINT) AS n
FROM v GROUP BY 1
"""

STORED_PREDICTIONS_CTE = PARSED_SEEDS_CTE + """,
current_seeds AS (SELECT * FROM parsed_seeds WHERE season = 2026),
template_pairs AS (
  SELECT matchup_id AS id, TRY_CAST(split_part(matchup_id, '_', 1) AS INT) AS season,
         TRY_CAST(split_part(matchup_id, '_', 2) AS BIGINT) AS team_a,
         TRY_CAST(split_part(matchup_id, '_', 3) AS BIGINT) AS team_b
  FROM matchup_template),
preds AS (
  SELECT p.id, t.league_id, p.season, p.team_a, p.team_b, sa.seed_num AS seed_a, sb.seed_num AS seed_b,
         1.0 / (1.0 + exp(-0.15 * (coalesce(sb.seed_num, 8) - coalesce(sa.seed_num, 8)))) AS pred
  FROM template_pairs p
  LEFT JOIN league_teams t ON t.team_id = p.team_a
  LEFT JOIN current_seeds sa ON sa.team_id = p.team_a
  LEFT JOIN current_seeds sb ON sb.team_id = p.team_b)
"""

SEED_BASELINE_PREDICTIONS_SQL = "WITH " + STORED_PREDICTIONS_CTE + " SELECT * FROM preds"

PREDICTION_STATS_SQL = "WITH " + STORED_PREDICTIONS_CTE + """
SELECT league_id, CAST(count(*) AS BIGINT) AS pairs, avg(pred) AS mean, stddev_pop(pred) AS std,
       min(pred) AS min, max(pred) AS max
FROM preds GROUP BY league_id
"""

ENRICHED_CTE = STORED_PREDICTIONS_CTE + """,
enriched AS (
  SELECT p.id, p.season, p.team_a, p.team_b, ta.team_name AS team_a_name, tb.team_name AS team_b_name,
         sa.seed AS team_a_seed, sb.seed AS team_b_seed, p.pred, p.league_id
  FROM preds p
  LEFT JOIN league_teams ta ON ta.team_id = p.team_a
  LEFT JOIN league_teams tb ON tb.team_id = p.team_b
  LEFT JOIN current_seeds sa ON sa.team_id = p.team_a
  LEFT JOIN current_seeds sb ON sb.team_id = p.team_b)
"""

ENRICH_PREDICTIONS_SQL = "WITH " + ENRICHED_CTE + """
SELECT id, season, team_a, team_b, team_a_name, team_b_name, team_a_seed, team_b_seed, pred FROM enriched
"""

LIST_PREDICTIONS_SQL = "WITH " + STORED_PREDICTIONS_CTE + """,
listed AS (
  SELECT p.id, p.pred, t1.team_name AS team1_name, t2.team_name AS team2_name,
         s1.seed AS team1_seed, s2.seed AS team2_seed
  FROM preds p
  JOIN league_teams t1 ON t1.team_id = CAST(split_part(p.id, '_', 2) AS BIGINT)
  JOIN league_teams t2 ON t2.team_id = CAST(split_part(p.id, '_', 3) AS BIGINT)
  LEFT JOIN current_seeds s1 ON s1.team_id = CAST(split_part(p.id, '_', 2) AS BIGINT)
  LEFT JOIN current_seeds s2 ON s2.team_id = CAST(split_part(p.id, '_', 3) AS BIGINT))
SELECT CAST(row_number() OVER (ORDER BY id COLLATE "C") AS BIGINT) AS position, * FROM listed
"""

MATCHUP_LOOKUP_SQL = "WITH " + STORED_PREDICTIONS_CTE + """,
req AS (SELECT team_a AS team1, team_b AS team2 FROM preds UNION ALL SELECT team_b, team_a FROM preds)
SELECT r.team1, r.team2,
       CASE WHEN r.team1 < r.team2 THEN p.pred ELSE 1 - p.pred END AS pred,
       t1.team_name AS team1_name, t2.team_name AS team2_name
FROM req r
LEFT JOIN preds p ON p.team_a = least(r.team1, r.team2) AND p.team_b = greatest(r.team1, r.team2)
LEFT JOIN league_teams t1 ON t1.team_id = r.team1
LEFT JOIN league_teams t2 ON t2.team_id = r.team2
"""

PREDICTION_PREVIEW_SQL = "WITH " + STORED_PREDICTIONS_CTE + """
SELECT id, CASE WHEN pred > 0.5 THEN team_a ELSE team_b END AS favourite,
       greatest(pred, 1 - pred) AS confidence, 1 - greatest(pred, 1 - pred) AS underdog_prob
FROM preds
"""

FIRST_ROUND_PREVIEW_SQL = "WITH " + ENRICHED_CTE + """,
fr AS (
  SELECT e.*, substr(team_a_seed, 1, 1) AS letter,
         CAST(regexp_extract(team_a_seed, '[0-9]+') AS INT) AS seed_a,
         CAST(regexp_extract(team_b_seed, '[0-9]+') AS INT) AS seed_b
  FROM enriched e
  WHERE team_a_seed IS NOT NULL AND team_b_seed IS NOT NULL
    AND substr(team_a_seed, 1, 1) = substr(team_b_seed, 1, 1)
    AND CAST(regexp_extract(team_a_seed, '[0-9]+') AS INT) + CAST(regexp_extract(team_b_seed, '[0-9]+') AS INT) = 17)
SELECT fr.league_id,
  CAST(row_number() OVER (PARTITION BY fr.league_id ORDER BY letter, seed_a, team_a_seed, team_b_seed, team_a, team_b) AS INT)
    AS position,
  team_a, team_b, team_a_name, team_b_name, team_a_seed, team_b_seed, pred,
  coalesce(CASE letter WHEN 'W' THEN ls.region_w WHEN 'X' THEN ls.region_x WHEN 'Y' THEN ls.region_y
                       WHEN 'Z' THEN ls.region_z END, 'Unknown') AS region,
  1 AS round, seed_a, seed_b
FROM fr LEFT JOIN (SELECT DISTINCT * FROM league_seasons WHERE season = 2026) ls ON ls.league_id = fr.league_id
"""

SEEDED_CTE = PARSED_SEEDS_CTE + """,
seeded AS (
  SELECT s.league_id, s.season,
    CAST(row_number() OVER (PARTITION BY s.league_id, s.season ORDER BY s.seed COLLATE "C") AS INT) AS position,
    s.team_id, t.team_name, s.seed, substr(s.seed, 1, 1) AS region_code, s.seed_num,
    coalesce(CASE substr(s.seed, 1, 1) WHEN 'W' THEN ls.region_w WHEN 'X' THEN ls.region_x
             WHEN 'Y' THEN ls.region_y WHEN 'Z' THEN ls.region_z END, substr(s.seed, 1, 1)) AS region_name
  FROM parsed_seeds s
  JOIN league_teams t ON t.team_id = s.team_id
  LEFT JOIN (SELECT DISTINCT * FROM league_seasons) ls ON ls.league_id = s.league_id AND ls.season = s.season)
"""

SEEDED_TEAMS_SQL = "WITH " + SEEDED_CTE + " SELECT * FROM seeded"

_SLOTS = "VALUES " + ", ".join(
    f"({r * 8 + s + 1}, '{region}{hi:02d}', '{region}{lo:02d}')"
    for r, region in enumerate("WXYZ")
    for s, (hi, lo) in enumerate(((1, 16), (8, 9), (5, 12), (4, 13), (6, 11), (3, 14), (7, 10), (2, 15)))
)

OPENING_ROUND_SQL = "WITH " + STORED_PREDICTIONS_CTE + ", " + SEEDED_CTE.replace(PARSED_SEEDS_CTE + ",", "") + f""",
slots(slot, seed1, seed2) AS ({_SLOTS}),
field AS (SELECT * FROM seeded WHERE season = 2026),
g AS (
  SELECT a.league_id, s.slot, a.region_name AS region, a.team_id AS team1, b.team_id AS team2
  FROM slots s JOIN field a ON a.seed = s.seed1 JOIN field b ON b.seed = s.seed2 AND b.league_id = a.league_id),
scored AS (
  SELECT g.*, coalesce(CASE WHEN g.team1 < g.team2 THEN p.pred ELSE 1 - p.pred END, 0.5) AS prob
  FROM g LEFT JOIN preds p ON p.team_a = least(g.team1, g.team2) AND p.team_b = greatest(g.team1, g.team2))
SELECT league_id, 1 AS round_no, 'Round of 64' AS round,
  CAST(row_number() OVER (PARTITION BY league_id ORDER BY slot) AS INT) AS game_no, region, team1, team2,
  round(prob, 4) AS team1_win_prob, CASE WHEN prob >= 0.5 THEN team1 ELSE team2 END AS winner
FROM scored
"""
