"""Reference SQL (DuckDB dialect) for raw result drops, their merge and the ingest report."""

from courtside.operators.features_sql import VALID_GAMES_CTE
from courtside.operators.quality_sql import TABLE_COLUMNS
from courtside.sources.tables import LEAGUE_TABLES

VALID_DROPS_CTE = r"""
cleaned AS (
  SELECT drop_file, line_no, landed_at,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
  FROM result_drops),
fields AS (
  SELECT drop_file, line_no, landed_at, string_split(t, ',') AS f
  FROM cleaned WHERE line_no <> 1 AND trim(t) <> ''),
typed AS (
  SELECT drop_file, line_no, landed_at, len(f) AS n,
    CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INT) END AS season,
    CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS INT) END AS day_num,
    CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS game_id,
    CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS w_team_id,
    CASE WHEN regexp_full_match(trim(f[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[5]) AS INT) END AS w_score,
    CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS BIGINT) END AS l_team_id,
    CASE WHEN regexp_full_match(trim(f[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[7]) AS INT) END AS l_score,
    upper(trim(f[8])) AS w_loc, trim(f[9]) AS ot_raw
  FROM fields),
valid_drops AS (
  SELECT p.drop_file, p.line_no, p.landed_at, p.game_id, tw.league_id, p.season, p.day_num, p.w_team_id,
         p.w_score, p.l_team_id, p.l_score, p.w_loc,
         CASE WHEN p.ot_raw = '' THEN NULL ELSE CAST(p.ot_raw AS INT) END AS num_ot
  FROM typed p
  JOIN league_teams tw ON tw.team_id = p.w_team_id
  JOIN league_teams tl ON tl.team_id = p.l_team_id
  WHERE p.n = 9 AND p.season IS NOT NULL AND p.day_num IS NOT NULL AND p.game_id IS NOT NULL
    AND p.w_team_id IS NOT NULL AND p.w_score IS NOT NULL AND p.l_team_id IS NOT NULL AND p.l_score IS NOT NULL
    AND p.w_loc IN ('H', 'A', 'N') AND (p.ot_raw = '' OR regexp_full_match(p.ot_raw, '[+-]?[0-9]+'))
    AND p.w_score > p.l_score AND p.w_team_id <> p.l_team_id)
"""

PARSE_RESULT_DROPS_SQL = "WITH " + VALID_DROPS_CTE + " SELECT * FROM valid_drops"

LANDED_FILE_INVENTORY_SQL = """
WITH d AS (SELECT drop_file, landed_at, CAST(count(*) AS BIGINT) AS lines,
                  CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
           FROM result_drops GROUP BY ALL)
SELECT drop_file, landed_at, lines, bytes,
       CAST(count(*) OVER (PARTITION BY drop_file) AS BIGINT) AS deliveries
FROM d
"""

UPSERT_RESULT_DROPS_SQL = "WITH " + VALID_GAMES_CTE + "," + VALID_DROPS_CTE + """,
candidates AS (
  SELECT game_id, league_id, season, day_num, w_team_id, w_score, l_team_id, l_score, w_loc, num_ot,
         'results' AS source, loaded_at AS version_at, 0 AS rank, NULL AS source_file, NULL AS source_line
  FROM valid_games
  UNION ALL
  SELECT game_id, league_id, season, day_num, w_team_id, w_score, l_team_id, l_score, w_loc, num_ot,
         'drop', landed_at, 1, drop_file, line_no
  FROM valid_drops),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id
    ORDER BY version_at DESC, rank DESC, source_file DESC NULLS LAST, source_line DESC NULLS LAST) AS r
  FROM candidates)
SELECT game_id, league_id, season, day_num, w_team_id, w_score, l_team_id, l_score, w_loc, num_ot, source, version_at
FROM ranked WHERE r = 1
"""

INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'loaded' AS status, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST({len(TABLE_COLUMNS[t])} AS INT) AS cols FROM {t}"
    for t in LEAGUE_TABLES
)
