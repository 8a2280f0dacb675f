"""Reference SQL (DuckDB dialect) for the pair parsers and the quality reports."""

from courtside.sources.tables import LEAGUE_TABLES, SEASON_TABLES

#: Delivered columns of every table, as the quality reports see them.
TABLE_COLUMNS = {
    "league_teams": ("team_id", "league_id", "team_name", "first_season", "last_season"),
    "league_seasons": ("league_id", "season", "day_zero", "region_w", "region_x", "region_y", "region_z"),
    "game_results": ("game_id", "league_id", "season", "day_num", "w_team_id", "w_score", "l_team_id",
                     "l_score", "w_loc", "num_ot", "loaded_at"),
    "box_scores": ("game_id", "league_id", "season", "day_num", "w_team_id", "w_score", "l_team_id",
                   "l_score", "w_loc", "num_ot")
    + tuple(f"{side}_{s}" for side in ("w", "l") for s in (
        "fgm", "fga", "fgm3", "fga3", "ftm", "fta", "or", "dr", "ast", "to", "stl", "blk", "pf")),
    "bracket_results": ("game_id", "league_id", "season", "day_num", "w_team_id", "w_score", "l_team_id",
                        "l_score", "w_loc", "num_ot"),
    "bracket_seeds": ("league_id", "season", "seed", "team_id"),
    "rank_snapshots": ("league_id", "season", "ranking_day", "system_name", "team_id", "ordinal_rank"),
    "matchup_template": ("matchup_id", "pred"),
    "result_drops": ("drop_file", "line_no", "line", "landed_at"),
}

CANONICAL_MATCHUPS_SQL = """
SELECT game_id, league_id, season, least(w_team_id, l_team_id) AS team_a,
       greatest(w_team_id, l_team_id) AS team_b, CAST(w_team_id < l_team_id AS INT) AS team1_won,
       CAST(season AS VARCHAR) || '_' || CAST(least(w_team_id, l_team_id) AS VARCHAR) || '_'
         || CAST(greatest(w_team_id, l_team_id) AS VARCHAR) AS matchup_id
FROM (SELECT DISTINCT * FROM bracket_results)
"""

PARSE_MATCHUP_IDS_SQL = """
SELECT matchup_id,
  CASE WHEN len(string_split(matchup_id, '_')) = 3 THEN TRY_CAST(string_split(matchup_id, '_')[1] AS INT) END AS season,
  CASE WHEN len(string_split(matchup_id, '_')) = 3 THEN TRY_CAST(string_split(matchup_id, '_')[2] AS BIGINT) END AS team_a,
  CASE WHEN len(string_split(matchup_id, '_')) = 3 THEN TRY_CAST(string_split(matchup_id, '_')[3] AS BIGINT) END AS team_b
FROM matchup_template
"""

TEMPLATE_FIELD_SIZES_SQL = """
WITH p AS (
  SELECT CAST(string_split(matchup_id, '_')[2] AS BIGINT) AS team_a,
         CAST(string_split(matchup_id, '_')[3] AS BIGINT) AS team_b
  FROM matchup_template),
l AS (SELECT t.league_id, p.* FROM p JOIN league_teams t ON t.team_id = p.team_a)
SELECT league_id,
  CAST((SELECT count(DISTINCT x) FROM (SELECT team_a AS x FROM l l2 WHERE l2.league_id = l.league_id
        UNION ALL SELECT team_b FROM l l3 WHERE l3.league_id = l.league_id)) AS BIGINT) AS teams,
  CAST(count(*) AS BIGINT) AS pairs
FROM l GROUP BY league_id
"""

ROWS_PER_SEASON_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, season, CAST(count(*) AS BIGINT) AS row_count FROM {t} GROUP BY season"
    for t in SEASON_TABLES
)

SEASON_COVERAGE_SQL = """
WITH s AS (""" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, season FROM {t} WHERE season IS NOT NULL" for t in SEASON_TABLES
) + """),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY season) AS INT) AS season_index,
             count(*) OVER (PARTITION BY table_name) AS n FROM s)
SELECT table_name, season, season_index, season_index = 1 AS is_first, season_index = n AS is_last FROM r
"""

NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count(\"{c}\") AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t} HAVING count(*) - count(\"{c}\") > 0"
    for t in LEAGUE_TABLES for c in TABLE_COLUMNS[t]
)

_BY_SEASON = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, season, '{c}' AS column_name, CAST(count(*) - count(\"{c}\") AS BIGINT) AS null_count "
    f"FROM {t} GROUP BY season HAVING count(*) - count(\"{c}\") > 0"
    for t in SEASON_TABLES for c in TABLE_COLUMNS[t] if c != "season"
)

NULL_AUDIT_BY_SEASON_SQL = f"""
WITH a AS ({_BY_SEASON})
SELECT *, CAST(row_number() OVER (PARTITION BY table_name
               ORDER BY null_count DESC, season ASC NULLS FIRST, column_name) AS INT) AS worst_rank
FROM a
"""

NULL_COLUMNS_PER_SEASON_SQL = f"""
WITH a AS ({_BY_SEASON})
SELECT table_name, season, CAST(count(DISTINCT column_name) AS BIGINT) AS columns_with_nulls FROM a GROUP BY ALL
"""

LOAD_CHECK_REPORT_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(min(season) AS INT) AS min_season, "
     f"CAST(max(season) AS INT) AS max_season FROM {t}")
    if "season" in TABLE_COLUMNS[t] else
    (f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS INT) AS min_season, "
     f"CAST(NULL AS INT) AS max_season FROM {t}")
    for t in LEAGUE_TABLES
)
