"""Declared schemas and domain constants.

Every landed table is read with one of these schemas, never with inference, so a
changed feed fails loudly at the scan instead of silently changing column types.
Basketball names live here and in ``plans``; operators take column names as
parameters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty per-game statistics delivered by the box-score feed, in feed order.
STATS = [
    "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
    "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS",
]

# The six statistics the models forecast.
TARGETS = ["PTS", "REB", "AST", "FG3M", "BLK", "STL"]

# The eleven prop markets in display order: the six targets, then the sums of
# points, rebounds, assists, steals and blocks.
MARKETS = ["PTS", "REB", "AST", "FG3M", "BLK", "STL", "PR", "PA", "AR", "SB", "PRA"]

# Parts of each combined market.
MARKET_PARTS = {
    "PR": ["PTS", "REB"],
    "PA": ["PTS", "AST"],
    "AR": ["AST", "REB"],
    "SB": ["STL", "BLK"],
    "PRA": ["PTS", "REB", "AST"],
}

POSITIONS = ["G", "F", "C"]

# Ridge penalty grid: 10 ** (-4 + 8k/9) for k = 0..9.
ALPHAS = [10.0 ** (-4.0 + 8.0 * k / 9.0) for k in range(10)]

# Categorical columns one-hot encoded per position.
CATEGORICALS = ["TEAM_ABBREVIATION", "OPPONENT", "PLAYOFFS"]

# Window feature families of the model, in column-suffix form.
FEATURE_FAMILIES = ["LAG1", "LAG2", "LAG3", "AVG_PRIOR", "RECENT_G", "PREV_VS_OPP", "PREV3_VS_OPP"]


def window_feature_names() -> list[str]:
    """The 140 window feature columns: each statistic times each family."""
    return [f"{s}_{fam}" for fam in FEATURE_FAMILIES for s in STATS]


def _dbl(names):
    return [T.StructField(n, T.DoubleType(), True) for n in names]


TEAMS = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("abbreviation", T.StringType(), True),
    T.StructField("nickname", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("full_name", T.StringType(), True),
    T.StructField("conference", T.StringType(), True),
    T.StructField("year_founded", T.IntegerType(), True),
    T.StructField("former_abbreviation", T.StringType(), True),
])

MARKETS_SCHEMA = T.StructType([
    T.StructField("STAT", T.StringType(), True),
    T.StructField("slug", T.StringType(), True),
    T.StructField("label", T.StringType(), True),
])

PLAYER_TOTALS = T.StructType(
    [
        T.StructField("PLAYER_ID", T.LongType(), True),
        T.StructField("PLAYER_NAME", T.StringType(), True),
        T.StructField("SEASON", T.IntegerType(), True),
        T.StructField("POSITION", T.StringType(), True),
        T.StructField("TEAM_ID", T.LongType(), True),
        T.StructField("TEAM_ABBREVIATION", T.StringType(), True),
        T.StructField("AGE", T.DoubleType(), True),
        T.StructField("GP", T.IntegerType(), True),
        T.StructField("W", T.IntegerType(), True),
        T.StructField("L", T.IntegerType(), True),
    ]
    + _dbl(STATS)
    + [
        T.StructField("W_PCT", T.DoubleType(), True),
        T.StructField("GP_RANK", T.IntegerType(), True),
        T.StructField("MIN_RANK", T.IntegerType(), True),
        T.StructField("PTS_RANK", T.IntegerType(), True),
        T.StructField("FG_PCT_RANK", T.IntegerType(), True),
    ]
)

BOX_SCORES = T.StructType(
    [
        T.StructField("SEASON", T.IntegerType(), True),
        T.StructField("SEASON_TYPE", T.StringType(), True),
        T.StructField("SEASON_ID", T.StringType(), True),
        T.StructField("PLAYER_ID", T.LongType(), True),
        T.StructField("PLAYER_NAME", T.StringType(), True),
        T.StructField("TEAM_ID", T.LongType(), True),
        T.StructField("TEAM_ABBREVIATION", T.StringType(), True),
        T.StructField("GAME_ID", T.StringType(), True),
        T.StructField("GAME_DATE", T.DateType(), True),
        T.StructField("MATCHUP", T.StringType(), True),
        T.StructField("WL", T.StringType(), True),
    ]
    + _dbl(STATS)
    + [
        T.StructField("FANTASY_PTS", T.DoubleType(), True),
        T.StructField("VIDEO_AVAILABLE", T.IntegerType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

ODDS_PAGES = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("crawl_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("html", T.StringType(), True),
])

LINE_SNAPSHOTS = T.StructType([
    T.StructField("STAT", T.StringType(), True),
    T.StructField("PLAYER", T.StringType(), True),
    T.StructField("LINE", T.DoubleType(), True),
    T.StructField("OVER", T.IntegerType(), True),
    T.StructField("UNDER", T.IntegerType(), True),
    T.StructField("saved_at", T.TimestampType(), True),
])

LANDED = {
    "teams": TEAMS,
    "markets": MARKETS_SCHEMA,
    "player_totals": PLAYER_TOTALS,
    "box_scores": BOX_SCORES,
    "odds_pages": ODDS_PAGES,
    "line_snapshots": LINE_SNAPSHOTS,
}

# Columns of the game-log stage, in order.
GAME_LOG_COLUMNS = (
    ["SEASON_ID", "PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "GAME_ID",
     "GAME_DATE", "MATCHUP", "WL"]
    + STATS
    + ["PLAYOFFS", "OPPONENT", "OPPONENT_ID"]
)

TIMELINE_COLUMNS = GAME_LOG_COLUMNS + ["AGE", "POSITION", "FUTURE_GAME"]

SERIES_KEY = ["PLAYER_ID", "POSITION", "GAME_DATE", "FUTURE_GAME"]

# What models and the reports on them read of a timeline row, besides its window features.
MODEL_COLUMNS = [*SERIES_KEY, "SEASON_ID", "GAME_ID", "PLAYER_NAME", *CATEGORICALS, *TARGETS]
