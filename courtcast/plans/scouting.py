"""What opponents allow, which games players missed, and which player a posted name stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.functions.names import folded_name
from courtcast.plans.landing import GAME_LOGS_CTE

LISTING = ["PLAYER", "GAME_DATE", "AWAY", "HOME"]


def defense_by_position(game_logs: DataFrame, player_totals: DataFrame) -> DataFrame:
    """Mean of each target statistic that a team allows a position in a season, against the league's.

    A player listed at two positions counts at both; one without season totals drops out.
    Sums and counts per team are made first, so the league's means come from a small table.
    """
    positions = player_totals.select(
        "PLAYER_ID", F.col("SEASON").cast("string").alias("year"), "POSITION").distinct()
    games = game_logs.where(F.col("OPPONENT").isNotNull()).select(
        "PLAYER_ID", F.substring("SEASON_ID", 1, 4).alias("year"), "SEASON_ID",
        F.trim("OPPONENT").alias("TEAM"), *schemas.TARGETS)
    teams = games.join(positions, ["PLAYER_ID", "year"]).groupBy("SEASON_ID", "TEAM", "POSITION").agg(
        *[F.struct(F.lit(t).alias("STAT"), F.count(t).alias("n"), F.sum(t).alias("total")).alias(t)
          for t in schemas.TARGETS])
    league = Window.partitionBy("SEASON_ID", "POSITION", "STAT")
    return (teams.select("SEASON_ID", "TEAM", "POSITION", F.inline(F.array(*schemas.TARGETS))).where("n > 0")
            .withColumn("allowed", F.col("total") / F.col("n"))
            .withColumn("league", F.sum("total").over(league) / F.sum("n").over(league))
            .select("SEASON_ID", "TEAM", "POSITION", "STAT", "n", "allowed", "league",
                    F.try_divide("allowed", "league").alias("ratio")))


def player_absences(game_logs: DataFrame) -> DataFrame:
    """Runs of consecutive team games that a player missed, and the date they returned.

    A player belongs to the team of their last game until they play for another one, or until
    the season ends. So each absence lies between one of their games and the next, and is the
    part of that team's schedule in between. Games of one day are in the order of their ids, also
    where a traded player's old and new team both play that day. A schedule is one array per
    team and season.
    """
    game = F.struct("GAME_DATE", "GAME_ID")
    schedules = game_logs.groupBy("SEASON_ID", "TEAM_ABBREVIATION").agg(F.collect_set(game).alias("schedule"))
    season = Window.partitionBy("PLAYER_ID", "SEASON_ID").orderBy("played")
    played = game_logs.select("PLAYER_ID", "SEASON_ID", "TEAM_ABBREVIATION", game.alias("played"))
    gaps = played.withColumn("next", F.lead("played").over(season)).join(
        schedules, ["SEASON_ID", "TEAM_ABBREVIATION"]).withColumn("missed", F.filter(
            "schedule", lambda g: (g > F.col("played")) & (F.col("next").isNull() | (g < F.col("next")))))
    return gaps.where(F.size("missed") > 0).select(
        "PLAYER_ID", "SEASON_ID", F.row_number().over(season).alias("absence_no"), "TEAM_ABBREVIATION",
        F.array_min("missed")["GAME_DATE"].alias("first_missed"), F.array_max("missed")["GAME_DATE"].alias("last_missed"),
        F.size("missed").cast("long").alias("games"), F.col("next")["GAME_DATE"].alias("returned"))


def line_player_match(line_history: DataFrame, game_logs: DataFrame, days: int = 365) -> DataFrame:
    """The player ids that each listed name can stand for: MATCHED, AMBIGUOUS or UNMATCHED.

    A player is a candidate if their latest game in the ``days`` before the listed one was for
    one of its two teams and under the same folded name. Every game log row carries the date
    of the player's next game, so the row that is latest on a given day is found by a range
    condition beside the name, at most one per player.
    """
    listed = line_history.select(*LISTING).distinct().withColumn("folded", F.nullif(folded_name("PLAYER"), F.lit("")))
    career = Window.partitionBy("PLAYER_ID").orderBy("GAME_DATE", "GAME_ID")
    spans = game_logs.select(
        F.col("PLAYER_ID").alias("candidate"), F.col("GAME_DATE").alias("since"), F.col("TEAM_ABBREVIATION").alias("team"),
        F.lead("GAME_DATE").over(career).alias("until"), folded_name("PLAYER_NAME").alias("name"))
    fits = ((F.col("name") == F.col("folded"))
            & F.col("GAME_DATE").between(F.col("since"), F.date_add("since", days))
            & (F.col("until").isNull() | (F.col("until") > F.col("GAME_DATE")))
            & ((F.col("team") == F.col("AWAY")) | (F.col("team") == F.col("HOME"))))
    found = listed.join(spans, fits, "left").groupBy(*LISTING).agg(
        F.array_sort(F.collect_set("candidate")).alias("candidates"))
    n = F.size("candidates")
    return found.select(
        *LISTING, F.when(n == 1, "MATCHED").when(n > 1, "AMBIGUOUS").otherwise("UNMATCHED").alias("status"),
        F.when(n == 1, F.get("candidates", F.lit(0))).alias("PLAYER_ID"), "candidates")


# Reference SQL (DuckDB).
DEFENSE_BY_POSITION_SQL = f"""WITH {GAME_LOGS_CTE}, positions AS (
  SELECT DISTINCT PLAYER_ID, CAST(SEASON AS VARCHAR) AS year, POSITION FROM player_totals
), values_allowed AS (
  SELECT SEASON_ID, trim(OPPONENT) AS TEAM, POSITION, unnest({list(schemas.TARGETS)}) AS STAT,
         unnest([{', '.join(schemas.TARGETS)}]) AS v
  FROM game_logs g JOIN positions p ON p.PLAYER_ID = g.PLAYER_ID AND p.year = substr(g.SEASON_ID, 1, 4)
  WHERE OPPONENT IS NOT NULL
), league AS (SELECT SEASON_ID, POSITION, STAT, avg(v) AS league FROM values_allowed GROUP BY ALL
), team AS (SELECT SEASON_ID, TEAM, POSITION, STAT, count(v) AS n, avg(v) AS allowed FROM values_allowed GROUP BY ALL)
SELECT SEASON_ID, TEAM, POSITION, STAT, n, allowed, league, CASE WHEN league <> 0 THEN allowed / league END AS ratio
FROM team JOIN league USING (SEASON_ID, POSITION, STAT) WHERE n > 0"""


PLAYER_ABSENCES_SQL = f"""WITH {GAME_LOGS_CTE}, team_games AS (
  SELECT DISTINCT SEASON_ID, TEAM_ABBREVIATION, GAME_DATE, GAME_ID FROM game_logs
), turns AS (
  SELECT PLAYER_ID, SEASON_ID, TEAM_ABBREVIATION, (GAME_DATE, GAME_ID) AS starts
  FROM game_logs
  QUALIFY TEAM_ABBREVIATION IS DISTINCT FROM
          lag(TEAM_ABBREVIATION) OVER (PARTITION BY PLAYER_ID, SEASON_ID ORDER BY GAME_DATE, GAME_ID)
), spells AS (
  SELECT *, lead(starts) OVER (PARTITION BY PLAYER_ID, SEASON_ID ORDER BY starts) AS ends FROM turns
), covered AS (
  SELECT s.*, t.GAME_DATE, t.GAME_ID, g.GAME_ID IS NULL AS missed,
         count(g.GAME_ID) OVER (PARTITION BY s.PLAYER_ID, s.SEASON_ID, s.starts ORDER BY t.GAME_DATE, t.GAME_ID) AS run
  FROM spells s
  JOIN team_games t ON t.SEASON_ID = s.SEASON_ID AND t.TEAM_ABBREVIATION = s.TEAM_ABBREVIATION
   AND (t.GAME_DATE, t.GAME_ID) >= s.starts AND (s.ends IS NULL OR (t.GAME_DATE, t.GAME_ID) < s.ends)
  LEFT JOIN game_logs g ON g.PLAYER_ID = s.PLAYER_ID AND g.GAME_ID = t.GAME_ID
), absences AS (
  SELECT PLAYER_ID, SEASON_ID, TEAM_ABBREVIATION, starts, run, min(GAME_DATE) AS first_missed,
         max(GAME_DATE) AS last_missed, count(*) AS games, max((GAME_DATE, GAME_ID)) AS last_game
  FROM covered WHERE missed GROUP BY ALL
)
SELECT a.PLAYER_ID, a.SEASON_ID,
       CAST(row_number() OVER (PARTITION BY a.PLAYER_ID, a.SEASON_ID ORDER BY a.starts, a.run) AS INTEGER) AS absence_no,
       a.TEAM_ABBREVIATION, first_missed, last_missed, games, min(g.GAME_DATE) AS returned
FROM absences a LEFT JOIN game_logs g ON g.PLAYER_ID = a.PLAYER_ID AND g.SEASON_ID = a.SEASON_ID
 AND (g.GAME_DATE, g.GAME_ID) > a.last_game
GROUP BY a.PLAYER_ID, a.SEASON_ID, a.TEAM_ABBREVIATION, a.starts, a.run, first_missed, last_missed, games"""
