"""What betting the forecasts would have earned, and what upcoming bets are worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.operators.dedup import latest_version
from courtcast.plans.audits import settled_lines

GAME = ["PLAYER_ID", "GAME_ID"]


def usable_odds(odds: Column) -> Column:
    """American odds, null where they say nothing: none are between -99 and 99."""
    return F.when(~odds.between(-99, 99), odds)


def win_per_unit(odds: Column) -> Column:
    """What a stake of one unit wins at American odds."""
    odds = usable_odds(odds)
    return F.when(odds > 0, odds / 100).otherwise(-100 / odds)


def by_market(value: str = "{}") -> Column:
    """One struct (STAT, value) per market; combined markets are the sum of their parts."""
    total = lambda market: sum((F.col(value.format(part)) for part in schemas.MARKET_PARTS.get(market, [market])), F.lit(0.0))
    return F.array(*[F.struct(F.lit(m).alias("STAT"), total(m).alias("value")) for m in schemas.MARKETS])


def market_forecasts(scored: DataFrame, key: list[str]) -> DataFrame:
    """Predictions per ``key`` and market as PREDICT, averaged over a player's positions."""
    means = scored.groupBy(*key).agg(*[F.avg(f"{t}_PREDICT").alias(t) for t in schemas.TARGETS])
    return means.select(*key, F.inline(by_market())).withColumnRenamed("value", "PREDICT")


def build_betting_backtest(line_history: DataFrame, game_logs: DataFrame, scored: DataFrame) -> DataFrame:
    """Per market: bets on the forecast's side of each game's last line, hits, pushes and profit.

    ``scored`` has out-of-sample predictions of past games. One unit is staked on each bet.
    """
    last = latest_version(settled_lines(line_history, game_logs), [*GAME, "STAT"], [F.col("crawl_id").desc()])
    bets = last.join(market_forecasts(scored, GAME), [*GAME, "STAT"])
    side = F.when(F.col("PREDICT") > F.col("LINE"), "OVER").when(F.col("PREDICT") < F.col("LINE"), "UNDER")
    won = win_per_unit(F.when(side == "OVER", F.col("OVER")).when(side == "UNDER", F.col("UNDER")))
    bets = bets.select("STAT", "OUTCOME", side.alias("side"), won.alias("won")).dropna()
    push, hit = F.col("OUTCOME") == "PUSH", F.col("OUTCOME") == F.col("side")
    found = bets.groupBy("STAT").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(push).alias("pushes"), F.count_if(hit).alias("hits"),
        F.sum(F.when(hit, F.col("won")).when(push, 0.0).otherwise(-1.0)).alias("profit"))
    every = line_history.sparkSession.createDataFrame([(m,) for m in schemas.MARKETS], "STAT string")
    out = every.join(found, "STAT", "left").fillna(0)
    return out.select("STAT", "n", "pushes", "hits", F.try_divide(F.col("hits"), F.col("n") - F.col("pushes")).alias("hit_rate"),
                      "profit", F.try_divide(F.col("profit"), F.col("n")).alias("roi"))


def build_bet_value(predictions: DataFrame, lines: DataFrame, scored: DataFrame) -> DataFrame:
    """Expected profit of either side of each upcoming line, for a stake of one unit.

    The forecast is spread by the errors that out-of-sample forecasts made for the same
    player and market: each past error is as likely as any other to happen again.
    """
    game = ["PLAYER_ID", "PLAYER_NAME", "GAME_DATE"]
    upcoming = market_forecasts(predictions.where("FUTURE_GAME = 1"), game).join(
        lines.where("LINE is not null").select(F.col("PLAYER").alias("PLAYER_NAME"), "STAT", "LINE", "OVER", "UNDER"),
        ["PLAYER_NAME", "STAT"]).where("PREDICT is not null")
    misses = scored.groupBy(*GAME).agg(*[(F.first(t) - F.avg(f"{t}_PREDICT")).alias(t) for t in schemas.TARGETS])
    errors = misses.select("PLAYER_ID", F.inline(by_market())).withColumnRenamed("value", "error").where("error is not null")
    bet = [*game, "STAT", "PREDICT", "LINE", "OVER", "UNDER"]
    result = F.col("PREDICT") + F.col("error")
    found = upcoming.join(errors, ["PLAYER_ID", "STAT"], "left").groupBy(*bet).agg(
        F.count("error").alias("n"), F.count_if(result > F.col("LINE")).alias("above"),
        F.count_if(result < F.col("LINE")).alias("below"))
    chance = lambda side: F.try_divide(F.col(side), F.col("n"))
    found = found.withColumns({"p_over": chance("above"), "p_under": chance("below")})
    value = lambda odds, win, lose: F.col(win) * win_per_unit(F.col(odds)) - F.col(lose)
    return found.select(*bet[:6], "n", "p_over", "p_under", value("OVER", "p_over", "p_under").alias("ev_over"),
                        value("UNDER", "p_under", "p_over").alias("ev_under"))
