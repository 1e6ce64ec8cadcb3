"""The modelling timeline: eligible players' history plus upcoming placeholders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast import schemas


def history_join(game_logs: DataFrame, eligible: DataFrame) -> DataFrame:
    """Game logs of eligible players, one copy per position; games for other teams drop out.

    The join is on the player alone, by whom the games already lie, so it does not move them.
    """
    entry = F.struct("PLAYER_NAME", "TEAM_ABBREVIATION", "AGE", "POSITION")
    rosters = eligible.groupBy("PLAYER_ID").agg(F.collect_list(entry).alias("_roster"))
    own = F.filter("_roster", lambda r: (r["PLAYER_NAME"] == F.col("PLAYER_NAME"))
                   & (r["TEAM_ABBREVIATION"] == F.col("TEAM_ABBREVIATION")))
    positions = F.transform(own, lambda r: F.struct(r["AGE"].alias("AGE"), r["POSITION"].alias("POSITION")))
    return game_logs.join(rosters, "PLAYER_ID").select(*game_logs.columns, F.inline(positions), F.lit(0).alias("FUTURE_GAME"))


def future_rows(eligible: DataFrame, prop_lines: DataFrame, matchups: DataFrame,
                playoffs_flag: int = 1) -> DataFrame:
    """One placeholder per eligible (player, position) with a posted line and a listed game."""
    with_line = eligible.join(
        prop_lines.select(F.col("PLAYER").alias("PLAYER_NAME")), "PLAYER_NAME", "left_semi")
    games = with_line.join(matchups.select("TEAM_ABBREVIATION", "OPPONENT", "GAME_DATE"),
                           "TEAM_ABBREVIATION")
    return games.select("PLAYER_NAME", "PLAYER_ID", "POSITION", "TEAM_ABBREVIATION",
                        "OPPONENT", "GAME_DATE",
                        F.lit(playoffs_flag).cast("int").alias("PLAYOFFS"),
                        F.lit(1).alias("FUTURE_GAME"))


def build_timeline(game_logs: DataFrame, eligible: DataFrame, prop_lines: DataFrame,
                   matchups: DataFrame) -> DataFrame:
    """Past games (FUTURE_GAME 0) and upcoming placeholders (FUTURE_GAME 1) in one table."""
    past = history_join(game_logs, eligible)
    # Partitioned like the history (by player), so the union keeps one partitioning
    # and the series windows need no second exchange of the history.
    future = future_rows(eligible, prop_lines, matchups).repartition("PLAYER_ID")
    both = past.unionByName(future, allowMissingColumns=True)
    return both.select(*schemas.TIMELINE_COLUMNS)


def _timeline_sql() -> str:
    from courtcast.plans.landing import ELIGIBLE_PLAYERS_CTE, GAME_LOGS_CTE
    from courtcast.plans.markets import PROP_LINES_CTE, UPCOMING_MATCHUPS_CTE
    cols = ", ".join(schemas.TIMELINE_COLUMNS)
    return f"""WITH {ELIGIBLE_PLAYERS_CTE}, {GAME_LOGS_CTE}, {PROP_LINES_CTE}, {UPCOMING_MATCHUPS_CTE},
timeline AS (
  SELECT {cols} FROM (
    SELECT g.*, e.AGE, e.POSITION, 0 AS FUTURE_GAME
    FROM game_logs g JOIN eligible_players e
      ON g.PLAYER_ID = e.PLAYER_ID AND g.PLAYER_NAME = e.PLAYER_NAME
     AND g.TEAM_ABBREVIATION = e.TEAM_ABBREVIATION)
  UNION ALL
  SELECT {", ".join(
        c if c in ("PLAYER_NAME", "PLAYER_ID", "POSITION", "TEAM_ABBREVIATION") else
        ("u.OPPONENT" if c == "OPPONENT" else "u.GAME_DATE" if c == "GAME_DATE" else
         "1 AS PLAYOFFS" if c == "PLAYOFFS" else "1 AS FUTURE_GAME" if c == "FUTURE_GAME" else
         f"NULL AS {c}")
        for c in schemas.TIMELINE_COLUMNS).replace("TEAM_ABBREVIATION,", "e.TEAM_ABBREVIATION,", 1)}
  FROM eligible_players e JOIN upcoming_matchups u ON u.TEAM_ABBREVIATION = e.TEAM_ABBREVIATION
  WHERE e.PLAYER_NAME IN (SELECT PLAYER FROM prop_lines)
)"""


# Reference SQL (DuckDB): the timeline as a CTE chain and as a query.
TIMELINE_CTE_SQL = _timeline_sql()
TIMELINE_SQL = TIMELINE_CTE_SQL + " SELECT * FROM timeline"
