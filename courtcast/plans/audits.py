"""Data-quality audits and summary statistics over the landed and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.plans.models import persist
from courtcast.operators.joins import fixed_dimension
from courtcast.plans.landing import team_ids

SECONDS_PER_DAY = 86400


def multi_position_players(eligible: DataFrame) -> DataFrame:
    """Eligible players listed at two or more positions."""
    g = eligible.groupBy("PLAYER_ID").agg(
        F.array_sort(F.collect_set("POSITION")).alias("positions"),
        F.min(F.col("PLAYER_NAME").cast("binary")).alias("_name"))
    return g.where(F.size("positions") >= 2).select(
        "PLAYER_ID", F.col("_name").cast("string").alias("PLAYER_NAME"), "positions")


def totals_reconciliation(player_totals: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Landed season totals beside totals recomputed from the game logs."""
    slices = player_totals.select("PLAYER_ID", "SEASON", "POSITION", "GP", "MIN", "PTS").distinct()
    logs = game_logs.select(
        "PLAYER_ID", F.substring("SEASON_ID", 1, 4).alias("_year"), "MIN", "PTS").groupBy(
        "PLAYER_ID", "_year").agg(
        F.count(F.lit(1)).alias("GP_LOGS"),
        F.sum("MIN").alias("MIN_LOGS"), F.sum("PTS").alias("PTS_LOGS"))
    out = slices.join(logs, (slices.PLAYER_ID == logs.PLAYER_ID)
                      & (slices.SEASON.cast("string") == logs._year), "left")
    return out.select(
        slices.PLAYER_ID, "SEASON", "POSITION", "GP",
        F.coalesce("GP_LOGS", F.lit(0)).cast("long").alias("GP_LOGS"),
        "MIN", F.coalesce("MIN_LOGS", F.lit(0.0)).alias("MIN_LOGS"),
        "PTS", F.coalesce("PTS_LOGS", F.lit(0.0)).alias("PTS_LOGS"))


def opponent_id_lookup(game_logs: DataFrame) -> DataFrame:
    """Each opponent code with its team id (null for unknown codes) and its row count."""
    return game_logs.groupBy("OPPONENT").agg(
        F.first("OPPONENT_ID", ignorenulls=True).alias("OPPONENT_ID"),
        F.count(F.lit(1)).alias("rows"))


def player_team_spells(game_logs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive games with one team, per player and season."""
    w = Window.partitionBy("PLAYER_ID", "SEASON_ID").orderBy("GAME_DATE", "GAME_ID")
    changed = F.coalesce(F.lag("TEAM_ABBREVIATION").over(w) != F.col("TEAM_ABBREVIATION"),
                         F.lit(True))
    marked = game_logs.select("PLAYER_ID", "SEASON_ID", "GAME_DATE", "GAME_ID", "TEAM_ABBREVIATION",
                              changed.cast("int").alias("_new"))
    numbered = marked.withColumn(
        "spell_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("PLAYER_ID", "SEASON_ID", "spell_no").agg(
        F.first("TEAM_ABBREVIATION").alias("TEAM_ABBREVIATION"),
        F.min("GAME_DATE").alias("first_game"), F.max("GAME_DATE").alias("last_game"),
        F.count(F.lit(1)).alias("games"))


def approx_distinct_players(game_logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per team and season (mergeable partials)."""
    return game_logs.groupBy("TEAM_ABBREVIATION", "SEASON_ID").agg(
        F.approx_count_distinct("PLAYER_ID", rsd).cast("double").alias("players_est"),
        F.count(F.lit(1)).alias("rows"))


def stat_quantiles_by_position(timeline: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per position and target (Greenwald-Khanna)."""
    past = timeline.where(F.col("FUTURE_GAME") == 0)
    pairs = F.array(*[F.struct(F.lit(t).alias("STAT"), F.col(t).alias("v")) for t in schemas.TARGETS])
    long = past.select("POSITION", F.inline(pairs))
    return long.groupBy("POSITION", "STAT").agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.9, accuracy).alias("p90"))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """In-sample MAE and bias per player, position and target."""
    past = predictions.where(F.col("FUTURE_GAME") == 0)
    pairs = F.array(*[F.struct(F.lit(t).alias("STAT"), F.col(t).alias("actual"),
                               F.col(f"{t}_PREDICT").alias("predict")) for t in schemas.TARGETS])
    long = past.select("PLAYER_ID", "POSITION", F.inline(pairs)).where(
        F.col("actual").isNotNull() & F.col("predict").isNotNull())
    diff = F.col("predict") - F.col("actual")
    return long.groupBy("PLAYER_ID", "POSITION", "STAT").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(diff)).alias("mae"), F.avg(diff).alias("bias"))


def player_season_averages(game_logs: DataFrame) -> DataFrame:
    """Per-game means of the twenty statistics per player, season and phase."""
    return game_logs.groupBy("PLAYER_ID", "SEASON_ID", "PLAYOFFS").agg(
        F.count(F.lit(1)).alias("games"), *[F.avg(s).alias(f"{s}_AVG") for s in schemas.STATS])


def feed_latency(box_scores: DataFrame, late_hours: int = 48) -> DataFrame:
    """Arrival delay per game date: rows, late rows and the longest delay in hours."""
    game_start = F.unix_date("GAME_DATE").cast("long") * SECONDS_PER_DAY
    arrived = F.unix_micros("ingested_at") / 1e6
    late_after = game_start + SECONDS_PER_DAY + late_hours * 3600
    return box_scores.groupBy("GAME_DATE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(arrived > late_after, 1)).alias("late_rows"),
        F.max((arrived - game_start) / 3600.0).alias("max_delay_hours"))


def box_score_revisions(box_scores: DataFrame) -> DataFrame:
    """Player-games with several distinct versions, and the statistics that changed."""
    first = F.min_by(F.struct(*schemas.STATS), "ingested_at")
    last = F.max_by(F.struct(*schemas.STATS), "ingested_at")
    # Rows of one player-game with the same arrival time are copies of one version.
    g = box_scores.groupBy("PLAYER_ID", "GAME_ID").agg(
        F.size(F.collect_set("ingested_at")).cast("long").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        first.alias("_first"), last.alias("_last"))
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_first.{s}").eqNullSafe(F.col(f"_last.{s}")), F.lit(s)) for s in
                  schemas.STATS]), lambda x: x.isNotNull())
    return g.where(F.col("versions") >= 2).select(
        "PLAYER_ID", "GAME_ID", "versions", "first_ingested_at", "last_ingested_at",
        F.array_sort(changed).alias("changed"))


def box_score_quarantine(box_scores: DataFrame, teams: DataFrame) -> DataFrame:
    """Each distinct box-score row with each validation rule it breaks."""
    codes = fixed_dimension(team_ids(teams).select(F.col("abbreviation").alias("_code")))
    rest = F.expr("substring(MATCHUP, length(TEAM_ABBREVIATION) + 1)")
    tail = r"^( vs\. | @ )([A-Za-z0-9]+)$"
    well_formed = F.col("MATCHUP").startswith(F.col("TEAM_ABBREVIATION")) & rest.rlike(tail)
    rows = box_scores.withColumn("_well", well_formed).withColumn(
        "_opp", F.when(F.col("_well"), F.regexp_extract(rest, tail, 2)))
    rows = rows.join(codes.select(F.col("_code").alias("_team_hit")),
                     F.col("TEAM_ABBREVIATION") == F.col("_team_hit"), "left")
    rows = rows.join(codes.select(F.col("_code").alias("_opp_hit")),
                     F.col("_opp") == F.col("_opp_hit"), "left")
    others = [s for s in schemas.STATS if s != "MIN"]
    partial = F.col("MIN").isNotNull() & (
        F.greatest(*[F.col(s).isNotNull().cast("int") for s in others]) == 0)
    over = ((F.col("FGM") > F.col("FGA")) | (F.col("FG3M") > F.col("FG3A"))
            | (F.col("FTM") > F.col("FTA")) | (F.col("FG3M") > F.col("FGM")))
    sums = ((F.col("REB") != F.col("OREB") + F.col("DREB"))
            | (F.col("PTS") != 2 * F.col("FGM") + F.col("FG3M") + F.col("FTM")))
    negative = F.greatest(*[(F.col(s) < 0).cast("int") for s in schemas.STATS
                            if s != "PLUS_MINUS"]) == 1
    reasons = F.array(
        F.when(~F.col("_well"), F.lit("bad_matchup")),
        F.when(F.col("_team_hit").isNull() | (F.col("_well") & F.col("_opp_hit").isNull()),
               F.lit("unknown_team")),
        F.when(partial, F.lit("partial")),
        F.when(F.coalesce(over, F.lit(False)), F.lit("made_over_attempts")),
        F.when(F.coalesce(sums, F.lit(False)), F.lit("sum_mismatch")),
        F.when(F.coalesce(negative, F.lit(False)), F.lit("negative")),
    )
    failing = rows.select(*box_scores.columns, F.array_compact(reasons).alias("_reasons")).where(
        F.size("_reasons") > 0).distinct()
    return failing.select("PLAYER_ID", "GAME_ID", "ingested_at", F.explode("_reasons").alias("reason"))


def unmatched_line_players(prop_lines: DataFrame, eligible: DataFrame) -> DataFrame:
    """Line players whose exact name matches no eligible player, with their market count."""
    names = eligible.select(F.col("PLAYER_NAME").alias("PLAYER"))
    out = prop_lines.join(names, "PLAYER", "left_anti")
    n = sum((F.col(f"{m}_LINE").isNotNull().cast("int") for m in schemas.MARKETS), F.lit(0))
    return out.select("PLAYER", n.cast("int").alias("markets"))


def market_actual(stat: str):
    """A market's value from box-score columns: the statistic or the sum of its parts."""
    parts = schemas.MARKET_PARTS.get(stat, [stat])
    total = None
    for p in parts:
        total = F.col(p) if total is None else total + F.col(p)
    return total


def settled_lines(line_history: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Archived lines with PLAYER_ID and GAME_ID of the one game they match, ACTUAL and OUTCOME.

    The lines are stored first, so that their pages are parsed once although their dates
    decide which games are shuffled.
    """
    lines = persist(line_history.where(F.col("LINE").isNotNull()), "posted_lines")
    first, last = (lines.select(f("GAME_DATE")).scalar() for f in (F.min, F.max))
    logs = game_logs.where(F.col("GAME_DATE").between(first, last)).select(
        "PLAYER_ID", "GAME_ID", "PLAYER_NAME", "GAME_DATE", "TEAM_ABBREVIATION", *sorted(set(schemas.TARGETS)))
    cond = ((lines.PLAYER == logs.PLAYER_NAME) & (lines.GAME_DATE == logs.GAME_DATE)
            & ((logs.TEAM_ABBREVIATION == lines.AWAY) | (logs.TEAM_ABBREVIATION == lines.HOME)))
    joined = lines.join(logs, cond).select(lines["*"], logs.PLAYER_ID, logs.GAME_ID, *[logs[t] for t in sorted(set(schemas.TARGETS))])
    actual = F.coalesce(*[F.when(F.col("STAT") == m, market_actual(m)) for m in schemas.MARKETS])
    w = Window.partitionBy("crawl_id", "STAT", "PLAYER")
    single = joined.withColumn("ACTUAL", actual).withColumn("_matches", F.count(F.lit(1)).over(w)).where(F.col("_matches") == 1)
    outcome = (F.when(F.col("ACTUAL") > F.col("LINE"), "OVER")
               .when(F.col("ACTUAL") < F.col("LINE"), "UNDER")
               .when(F.col("ACTUAL") == F.col("LINE"), "PUSH"))
    return single.select(*line_history.columns, "PLAYER_ID", "GAME_ID", "ACTUAL", outcome.alias("OUTCOME"))


def line_outcomes(line_history: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Settle each archived line against the box score of the game it was posted for."""
    return settled_lines(line_history, game_logs).select(
        "crawl_id", "STAT", "PLAYER", "GAME_DATE", "LINE", "ACTUAL", "OUTCOME")


def prediction_hit_rate(outcomes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per market: how often the model's side of the line matched the result (in-sample)."""
    settled = outcomes.where(F.col("STAT").isin(schemas.TARGETS) & F.col("OUTCOME").isin("OVER", "UNDER"))
    past = predictions.where(F.col("FUTURE_GAME") == 0).groupBy("PLAYER_NAME", "GAME_DATE").agg(
        *[F.avg(f"{t}_PREDICT").alias(t) for t in schemas.TARGETS])
    joined = settled.join(past, (settled.PLAYER == past.PLAYER_NAME) & (settled.GAME_DATE == past.GAME_DATE))
    pred = F.coalesce(*[F.when(F.col("STAT") == t, F.col(t)) for t in schemas.TARGETS])
    side = F.when(pred > F.col("LINE"), "OVER").when(pred < F.col("LINE"), "UNDER")
    counted = joined.select("STAT", side.alias("side"), "OUTCOME").where(F.col("side").isNotNull())
    g = counted.groupBy("STAT").agg(F.count(F.lit(1)).alias("n"),
                                    F.count(F.when(F.col("side") == F.col("OUTCOME"), 1)).alias("hits"))
    # Every single market gets a row; one with nothing settled has n 0 and no rate.
    every = outcomes.sparkSession.createDataFrame([(t,) for t in schemas.TARGETS], "STAT string")
    out = every.join(g, "STAT", "left").select(
        "STAT", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
    return out.withColumn("hit_rate", F.when(F.col("n") > 0, F.col("hits") / F.col("n")))


# Reference SQL (DuckDB) for the audits.
def _sql_with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes)


def _game_logs_cte() -> str:
    from courtcast.plans.landing import GAME_LOGS_CTE
    return GAME_LOGS_CTE


def _eligible_cte() -> str:
    from courtcast.plans.landing import ELIGIBLE_PLAYERS_CTE
    return ELIGIBLE_PLAYERS_CTE


PLAYER_SEASON_AVERAGES_SQL = _sql_with(_game_logs_cte()) + (
    " SELECT PLAYER_ID, SEASON_ID, PLAYOFFS, count(*) AS games, "
    + ", ".join(f"avg({s}) AS {s}_AVG" for s in schemas.STATS)
    + " FROM game_logs GROUP BY PLAYER_ID, SEASON_ID, PLAYOFFS")

FEED_LATENCY_SQL = """SELECT GAME_DATE, count(*) AS rows,
  count(*) FILTER (WHERE epoch(ingested_at) > epoch(CAST(GAME_DATE AS TIMESTAMP)) + 86400 + 48 * 3600) AS late_rows,
  max((epoch(ingested_at) - epoch(CAST(GAME_DATE AS TIMESTAMP))) / 3600.0) AS max_delay_hours
FROM box_scores GROUP BY GAME_DATE"""

BOX_SCORE_REVISIONS_SQL = """WITH v AS (SELECT DISTINCT * EXCLUDE (SEASON, SEASON_TYPE) FROM box_scores),
firsts AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, GAME_ID ORDER BY ingested_at) = 1),
lasts AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, GAME_ID ORDER BY ingested_at DESC) = 1),
g AS (SELECT PLAYER_ID, GAME_ID, count(*) AS versions, min(ingested_at) AS first_ingested_at,
             max(ingested_at) AS last_ingested_at FROM v GROUP BY PLAYER_ID, GAME_ID HAVING count(*) >= 2)
SELECT g.*, list_sort(list_filter([""" + ", ".join(
    f"CASE WHEN f.{s} IS DISTINCT FROM l.{s} THEN '{s}' END" for s in schemas.STATS) + """], lambda x: x IS NOT NULL)) AS changed
FROM g JOIN firsts f USING (PLAYER_ID, GAME_ID) JOIN lasts l USING (PLAYER_ID, GAME_ID)"""

BOX_SCORE_QUARANTINE_SQL = """WITH codes AS (SELECT DISTINCT abbreviation FROM teams WHERE abbreviation IS NOT NULL),
b AS (SELECT DISTINCT * FROM box_scores),
c AS (
  SELECT *, starts_with(MATCHUP, TEAM_ABBREVIATION)
            AND regexp_matches(substr(MATCHUP, length(TEAM_ABBREVIATION) + 1), '^( vs\\. | @ )([A-Za-z0-9]+)$') AS well,
         regexp_extract(substr(MATCHUP, length(TEAM_ABBREVIATION) + 1), '^( vs\\. | @ )([A-Za-z0-9]+)$', 2) AS opp
  FROM b)
SELECT PLAYER_ID, GAME_ID, ingested_at, reason FROM (
  SELECT PLAYER_ID, GAME_ID, ingested_at, 'bad_matchup' AS reason FROM c WHERE NOT well
  UNION ALL
  SELECT PLAYER_ID, GAME_ID, ingested_at, 'unknown_team' FROM c
  WHERE TEAM_ABBREVIATION NOT IN (SELECT abbreviation FROM codes)
     OR (well AND opp NOT IN (SELECT abbreviation FROM codes))
  UNION ALL
  SELECT PLAYER_ID, GAME_ID, ingested_at, 'partial' FROM c
  WHERE MIN IS NOT NULL AND """ + " AND ".join(f"{s} IS NULL" for s in schemas.STATS if s != "MIN") + """
  UNION ALL
  SELECT PLAYER_ID, GAME_ID, ingested_at, 'made_over_attempts' FROM c
  WHERE FGM > FGA OR FG3M > FG3A OR FTM > FTA OR FG3M > FGM
  UNION ALL
  SELECT PLAYER_ID, GAME_ID, ingested_at, 'sum_mismatch' FROM c
  WHERE REB <> OREB + DREB OR PTS <> 2 * FGM + FG3M + FTM
  UNION ALL
  SELECT PLAYER_ID, GAME_ID, ingested_at, 'negative' FROM c
  WHERE """ + " OR ".join(f"{s} < 0" for s in schemas.STATS if s != "PLUS_MINUS") + ")"

OPPONENT_ID_LOOKUP_SQL = _sql_with(_game_logs_cte()) + (
    " SELECT OPPONENT, any_value(OPPONENT_ID) AS OPPONENT_ID, count(*) AS rows"
    " FROM game_logs GROUP BY OPPONENT")

MULTI_POSITION_PLAYERS_SQL = _sql_with(_eligible_cte()) + """ SELECT PLAYER_ID,
  min(PLAYER_NAME) AS PLAYER_NAME, list_sort(list(DISTINCT POSITION)) AS positions
FROM eligible_players GROUP BY PLAYER_ID HAVING count(DISTINCT POSITION) >= 2"""

TOTALS_RECONCILIATION_SQL = _sql_with(_game_logs_cte()) + """,
s AS (SELECT DISTINCT PLAYER_ID, SEASON, POSITION, GP, MIN, PTS FROM player_totals),
l AS (SELECT PLAYER_ID, substr(SEASON_ID, 1, 4) AS y, count(*) AS GP_LOGS,
             sum(MIN) AS MIN_LOGS, sum(PTS) AS PTS_LOGS FROM game_logs GROUP BY ALL)
SELECT s.PLAYER_ID, s.SEASON, s.POSITION, s.GP, coalesce(l.GP_LOGS, 0) AS GP_LOGS,
       s.MIN, coalesce(l.MIN_LOGS, 0) AS MIN_LOGS, s.PTS, coalesce(l.PTS_LOGS, 0) AS PTS_LOGS
FROM s LEFT JOIN l ON l.PLAYER_ID = s.PLAYER_ID AND l.y = CAST(s.SEASON AS VARCHAR)"""

PLAYER_TEAM_SPELLS_SQL = _sql_with(_game_logs_cte()) + """,
m AS (SELECT PLAYER_ID, SEASON_ID, GAME_DATE, GAME_ID, TEAM_ABBREVIATION,
             CASE WHEN lag(TEAM_ABBREVIATION) OVER w IS DISTINCT FROM TEAM_ABBREVIATION
                  OR lag(TEAM_ABBREVIATION) OVER w IS NULL THEN 1 ELSE 0 END AS new_spell
      FROM game_logs WINDOW w AS (PARTITION BY PLAYER_ID, SEASON_ID ORDER BY GAME_DATE, GAME_ID)),
n AS (SELECT *, CAST(sum(new_spell) OVER (PARTITION BY PLAYER_ID, SEASON_ID ORDER BY GAME_DATE, GAME_ID
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no FROM m)
SELECT PLAYER_ID, SEASON_ID, spell_no, any_value(TEAM_ABBREVIATION) AS TEAM_ABBREVIATION,
       min(GAME_DATE) AS first_game, max(GAME_DATE) AS last_game, count(*) AS games
FROM n GROUP BY PLAYER_ID, SEASON_ID, spell_no"""


def _unmatched_sql() -> str:
    from courtcast.plans.markets import PROP_LINES_CTE
    n = " + ".join(f"CAST({m}_LINE IS NOT NULL AS INTEGER)" for m in schemas.MARKETS)
    return (f"WITH {PROP_LINES_CTE}, {_eligible_cte()} SELECT PLAYER, CAST({n} AS INTEGER) AS markets "
            "FROM prop_lines WHERE PLAYER NOT IN (SELECT PLAYER_NAME FROM eligible_players "
            "WHERE PLAYER_NAME IS NOT NULL)")


UNMATCHED_LINE_PLAYERS_SQL = _unmatched_sql()


def _line_outcomes_sql() -> str:
    from courtcast.plans.markets import LINE_HISTORY_CTE
    actual = "CASE STAT " + " ".join(
        f"WHEN '{m}' THEN {' + '.join(schemas.MARKET_PARTS.get(m, [m]))}" for m in schemas.MARKETS) + " END"
    return f"""WITH {LINE_HISTORY_CTE}, {_game_logs_cte()},
matched AS (
  SELECT h.crawl_id, h.STAT, h.PLAYER, h.GAME_DATE, h.LINE,
         g.PTS, g.REB, g.AST, g.FG3M, g.BLK, g.STL
  FROM line_history h JOIN game_logs g
    ON g.PLAYER_NAME = h.PLAYER AND g.GAME_DATE = h.GAME_DATE
   AND (g.TEAM_ABBREVIATION = h.AWAY OR g.TEAM_ABBREVIATION = h.HOME)
  WHERE h.LINE IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY h.crawl_id, h.STAT, h.PLAYER) = 1
), settled AS (SELECT *, {actual} AS ACTUAL FROM matched)
SELECT crawl_id, STAT, PLAYER, GAME_DATE, LINE, ACTUAL,
       CASE WHEN ACTUAL > LINE THEN 'OVER' WHEN ACTUAL < LINE THEN 'UNDER'
            WHEN ACTUAL = LINE THEN 'PUSH' END AS OUTCOME
FROM settled"""


# Reference SQL (DuckDB): archived lines settled against the box score of their game.
LINE_OUTCOMES_SQL = _line_outcomes_sql()


def line_recent_hit_rate(lines: DataFrame, game_logs: DataFrame, last_n: int = 10) -> DataFrame:
    """How each current line compares with the player's last ``last_n`` games.

    Lines carry a name, not an id, so games are matched on the exact name. The
    last games per name are taken with a row-number limit, which the planner
    applies before the shuffle (partial top-n per task), so no name's full
    history is gathered. The market's value is the statistic, or the sum of its
    parts for combined markets (null if any part is null).
    """
    w = Window.partitionBy("PLAYER_NAME").orderBy(F.col("GAME_DATE").desc(), F.col("GAME_ID").desc())
    recent = (game_logs.select("PLAYER_NAME", "GAME_DATE", "GAME_ID", *schemas.TARGETS)
              .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= last_n))
    current = lines.where(F.col("LINE").isNotNull()).select("STAT", "PLAYER", "LINE")
    joined = current.join(recent, current.PLAYER == recent.PLAYER_NAME, "left")
    value = F.coalesce(*[F.when(F.col("STAT") == m, market_actual(m)) for m in schemas.MARKETS])
    scored = joined.select("STAT", "PLAYER", "LINE", value.alias("v"))
    g = scored.groupBy("STAT", "PLAYER", "LINE").agg(
        F.count("v").alias("games"), F.avg("v").alias("avg_value"),
        F.count(F.when(F.col("v") > F.col("LINE"), 1)).alias("overs"),
        F.count(F.when(F.col("v") < F.col("LINE"), 1)).alias("unders"),
        F.count(F.when(F.col("v") == F.col("LINE"), 1)).alias("pushes"))
    return g.withColumn("over_rate", F.when(F.col("games") > 0, F.col("overs") / F.col("games")))


def _line_recent_hit_rate_sql(last_n: int = 10) -> str:
    from courtcast.plans.markets import LINES_WITH_FALLBACK_CTE
    value = "CASE l.STAT " + " ".join(
        f"WHEN '{m}' THEN {' + '.join('r.' + p for p in schemas.MARKET_PARTS.get(m, [m]))}"
        for m in schemas.MARKETS) + " END"
    return f"""WITH {LINES_WITH_FALLBACK_CTE}, {_game_logs_cte()},
recent AS (SELECT * FROM game_logs
           QUALIFY row_number() OVER (PARTITION BY PLAYER_NAME ORDER BY GAME_DATE DESC, GAME_ID DESC) <= {last_n}),
scored AS (SELECT l.STAT, l.PLAYER, l.LINE, {value} AS v
           FROM lines_with_fallback l LEFT JOIN recent r ON r.PLAYER_NAME = l.PLAYER
           WHERE l.LINE IS NOT NULL)
SELECT STAT, PLAYER, LINE, count(v) AS games, avg(v) AS avg_value,
       count(*) FILTER (WHERE v > LINE) AS overs, count(*) FILTER (WHERE v < LINE) AS unders,
       count(*) FILTER (WHERE v = LINE) AS pushes,
       CASE WHEN count(v) > 0 THEN (count(*) FILTER (WHERE v > LINE)) / count(v) END AS over_rate
FROM scored GROUP BY STAT, PLAYER, LINE"""


# Reference SQL (DuckDB): current lines against the player's last ten games.
LINE_RECENT_HIT_RATE_SQL = _line_recent_hit_rate_sql()
