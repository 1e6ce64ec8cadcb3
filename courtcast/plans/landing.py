"""Stages that turn landed feeds into clean tables: rosters and game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.functions import scalars as S
from courtcast.operators.dedup import latest_version
from courtcast.operators.joins import fixed_dimension
from courtcast.sources.landed import drop_columns_matching

ROSTER_COLUMNS = ["PLAYER_NAME", "PLAYER_ID", "AGE", "POSITION", "TEAM_ABBREVIATION"]


def eligibility_filter(df: DataFrame, min_limit: float = 500, gp_limit: int = 30) -> DataFrame:
    """Rows meeting both inclusive thresholds; a null minutes or games value fails."""
    return df.where((F.col("MIN") >= min_limit) & (F.col("GP") >= gp_limit))


def build_eligible_players(player_totals: DataFrame, season: int | None = None,
                           min_limit: float = 500, gp_limit: int = 30) -> DataFrame:
    """Roster of regular players by position for one season.

    ``season`` defaults to the latest season present. One row per (player,
    position); exact repeated source rows count once.
    """
    totals = drop_columns_matching(player_totals)
    if season is None:
        latest = player_totals.select(F.max("SEASON")).scalar()
        totals = totals.where(F.col("SEASON") == latest)
    else:
        totals = totals.where(F.col("SEASON") == F.lit(season))
    kept = eligibility_filter(totals, min_limit, gp_limit)
    return kept.select(*ROSTER_COLUMNS).dropDuplicates(["PLAYER_ID", "POSITION"])


def team_ids(teams: DataFrame) -> DataFrame:
    """abbreviation -> id, one id per code (the least if a code were listed twice)."""
    return teams.where(F.col("abbreviation").isNotNull()).groupBy("abbreviation").agg(
        F.min("id").alias("id"))


def latest_box_scores(box_scores: DataFrame) -> DataFrame:
    """One row per (PLAYER_ID, GAME_ID): the latest arrival; exact repeats once.

    The feed is hash-partitioned on PLAYER_ID alone. That satisfies the
    de-duplication window on (PLAYER_ID, GAME_ID) and, downstream, the series
    windows on (POSITION, PLAYER_ID), so the largest table is shuffled once. One
    player's games are bounded by the schedule, so no partition can be hot.
    """
    by_player = box_scores.repartition("PLAYER_ID")
    return latest_version(by_player, ["PLAYER_ID", "GAME_ID"], [F.col("ingested_at").desc()])


def with_opponent(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add PLAYOFFS, OPPONENT (parsed from MATCHUP) and OPPONENT_ID (team lookup)."""
    ids = team_ids(teams).select(F.col("abbreviation").alias("OPPONENT"),
                                 F.col("id").alias("OPPONENT_ID"))
    out = df.withColumn("PLAYOFFS", (F.col("SEASON_TYPE") == "Playoffs").cast("int")).withColumn(
        "OPPONENT", S.opponent_from_matchup(F.col("MATCHUP")))
    return out.join(fixed_dimension(ids), "OPPONENT", "left")


def build_game_logs(box_scores: DataFrame, teams: DataFrame, seasons=None,
                    keep_arrival: bool = False) -> DataFrame:
    """Multi-season game logs: latest version per player and game, phase flag,
    opponent code and opponent id. ``seasons`` (start years) prunes the feed."""
    df = box_scores if seasons is None else box_scores.where(F.col("SEASON").isin(list(seasons)))
    out = with_opponent(latest_box_scores(df), teams)
    cols = list(schemas.GAME_LOG_COLUMNS) + (["ingested_at"] if keep_arrival else [])
    return out.select(*cols)


# Reference SQL (DuckDB over the landed tables as views) stating what the stages return.

# Latest season's regular players, one row per (player, position).
ELIGIBLE_PLAYERS_CTE = """eligible_players AS (
  SELECT DISTINCT ON (PLAYER_ID, POSITION) PLAYER_NAME, PLAYER_ID, AGE, POSITION, TEAM_ABBREVIATION
  FROM player_totals
  WHERE SEASON = (SELECT max(SEASON) FROM player_totals) AND MIN >= 500 AND GP >= 30
)"""

ELIGIBLE_PLAYERS_SQL = f"WITH {ELIGIBLE_PLAYERS_CTE} SELECT * FROM eligible_players"

# Latest version of each (player, game) with phase flag, opponent code and id.
GAME_LOGS_CTE = """game_logs AS (
  SELECT SEASON_ID, PLAYER_ID, PLAYER_NAME, TEAM_ID, TEAM_ABBREVIATION, GAME_ID, GAME_DATE, MATCHUP,
         WL, MIN, FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT, FTM, FTA, FT_PCT, OREB, DREB, REB, AST, STL,
         BLK, TOV, PF, PTS, PLUS_MINUS,
         CAST(SEASON_TYPE = 'Playoffs' AS INTEGER) AS PLAYOFFS, l.OPPONENT,
         t.id AS OPPONENT_ID
  FROM (
    SELECT *, CASE WHEN regexp_matches(MATCHUP, ' vs\\. | @ ')
                   THEN regexp_extract(MATCHUP, '^.*?(?: vs\\. | @ )(.*)$', 1) END AS OPPONENT
    FROM box_scores
    QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, GAME_ID ORDER BY ingested_at DESC) = 1
  ) l
  LEFT JOIN (SELECT abbreviation, min(id) AS id FROM teams
             WHERE abbreviation IS NOT NULL GROUP BY abbreviation) t
    ON t.abbreviation = l.OPPONENT
)"""

GAME_LOGS_SQL = f"WITH {GAME_LOGS_CTE} SELECT * FROM game_logs"
