"""Named jobs, each a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder of landed tables (``<name>.parquet``). Jobs build
lazy plans over it; jobs that fit models or write stage tables need the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.operators import ridge
from courtcast.plans import audits, backfill, backtest, betting, markets, models, scouting
from courtcast.plans.pipeline import Pipeline
from courtcast.sources import pages as P

# ---------------------------------------------------------------- landing stages
# Stage jobs write their table (into ``path``, or a new folder under the session's
# checkpoint folder) and return it read back from storage.


def _model_pipeline(spark: SparkSession, data_dir: str) -> Pipeline:
    """Stages for jobs that return no whole timeline rows."""
    return Pipeline(spark, data_dir, whole_rows=False)


def lines_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines per market, whole unposted markets taken from the stored snapshot."""
    return Pipeline(spark, data_dir).lines_with_fallback


# ---------------------------------------------------------------- line analytics


def line_implied_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied probabilities of each current line's prices, the book's hold and the fair over probability."""
    return markets.build_line_implied_probability(Pipeline(spark, data_dir).lines_with_fallback)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table body row of every archived page, cells named by the table header."""
    return P.html_table_rows(Pipeline(spark, data_dir).landed.odds_pages)


def html_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game block of every archived page: away and home codes and the date label."""
    return P.html_matchups(Pipeline(spark, data_dir).landed.odds_pages)


def line_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every posted line of every crawl, appended crawl by crawl to a stored history."""
    p = Pipeline(spark, data_dir)
    return markets.append_line_history(spark, p.landed.odds_pages, p.landed.markets,
                                       root or _fresh(spark, "line_history"))


def line_board_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines each past refresh had, unposted markets falling back to earlier rounds."""
    p = Pipeline(spark, data_dir)
    return backfill.build_line_board_backfill(p.landed.odds_pages, p.landed.markets, p.landed.line_snapshots)


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each player's line for one game moved across crawl rounds."""
    return markets.build_line_movement(Pipeline(spark, data_dir).line_history)


def page_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's latest crawl, last fetch, page count and whether it posted any rows."""
    p = Pipeline(spark, data_dir)
    return markets.build_page_markets(p.landed.odds_pages, p.landed.markets)


def odds_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page fetch: market, page number, and counts of games, tables, rows and unreadable odds cells."""
    p = Pipeline(spark, data_dir)
    return markets.build_odds_page_audit(p.landed.odds_pages, p.landed.markets)


def unmatched_line_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players on current lines whose exact name matches no eligible player, so they get no forecast."""
    p = Pipeline(spark, data_dir)
    return audits.unmatched_line_players(p.prop_lines, p.eligible_players)


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived lines settled against the box score of the game they were posted for."""
    p = Pipeline(spark, data_dir)
    return audits.line_outcomes(p.line_history, p.game_logs)


def prediction_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, how often the model's side of the line matched the settled outcome (in-sample)."""
    p = _model_pipeline(spark, data_dir)
    return audits.prediction_hit_rate(audits.line_outcomes(p.line_history, p.game_logs),
                                      p.predictions)


# ---------------------------------------------------------------- roster and log audits


def multi_position_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible players listed at two or more positions (modelled once per position)."""
    return audits.multi_position_players(Pipeline(spark, data_dir).eligible_players)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed season totals beside totals recomputed from the game logs."""
    p = Pipeline(spark, data_dir)
    return audits.totals_reconciliation(p.landed.player_totals, p.game_logs)


def opponent_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each opponent code parsed from matchups, the team id it resolves to, and its row count."""
    return audits.opponent_id_lookup(Pipeline(spark, data_dir).game_logs)


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's continuous runs of games with one team per season."""
    return audits.player_team_spells(Pipeline(spark, data_dir).game_logs)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players (HyperLogLog) and exact rows per team and season."""
    return audits.approx_distinct_players(Pipeline(spark, data_dir).game_logs)


def player_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game averages of the twenty statistics per player, season and phase."""
    return audits.player_season_averages(Pipeline(spark, data_dir).game_logs)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of the box-score feed per game date: rows, late rows, longest delay."""
    return audits.feed_latency(Pipeline(spark, data_dir).landed.box_scores)


def box_score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games that arrived in several versions, with the statistics that changed."""
    return audits.box_score_revisions(Pipeline(spark, data_dir).landed.box_scores)


def box_score_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Distinct box-score rows breaking a validation rule, written to a quarantine table."""
    p = Pipeline(spark, data_dir)
    failing = audits.box_score_quarantine(p.landed.box_scores, p.landed.teams)
    target = path or _fresh(spark, "box_score_quarantine")
    failing.write.parquet(target)
    return spark.read.schema(failing.schema).parquet(target)


def stat_quantiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each target per position."""
    return audits.stat_quantiles_by_position(Pipeline(spark, data_dir).timeline)


def defense_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each team allows opposing players per position and statistic, against the league's mean."""
    p = Pipeline(spark, data_dir)
    return scouting.defense_by_position(p.game_logs, p.landed.player_totals)


def player_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of team games that each player missed, and when they returned."""
    return scouting.player_absences(Pipeline(spark, data_dir).game_logs)


def line_player_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on archived prop pages linked to player ids, with ambiguous and unmatched ones."""
    p = Pipeline(spark, data_dir)
    return scouting.line_player_match(p.line_history, p.game_logs)


# ---------------------------------------------------------------- models


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted category levels per position used to encode team, opponent and playoff flag."""
    return models.one_hot_levels(Pipeline(spark, data_dir).timeline)


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position means of the 140 window features over past rows, used to fill gaps."""
    return models.impute_means(Pipeline(spark, data_dir).features)


def ridge_fit(spark: SparkSession, data_dir: str, target: str = "PTS",
              alpha: float = 1.0) -> DataFrame:
    """Per-position ridge fit of one target at one fixed penalty."""
    p = _model_pipeline(spark, data_dir)
    spec = models.model_spec()
    spec.targets = [target]
    spec.alphas = [alpha]
    fitted = ridge.fit(models.training_rows(p.model_features), spark, spec, with_loo=False)
    table = ridge.model_table(spark, fitted, spec, alpha=alpha)
    return table.select("POSITION", "intercept", "coef", "feature_names", "n")


def ridge_loo_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error per position, target and penalty, marking the chosen penalty."""
    p = _model_pipeline(spark, data_dir)
    return p.fitted.loo_table(spark, p.spec)


def model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model table: chosen penalty, coefficients and means per position and target."""
    return _model_pipeline(spark, data_dir).model_table


def model_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R² of each stored model on its training rows."""
    p = _model_pipeline(spark, data_dir)
    return models.model_r2(p.predictions, p.model_table)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error summary of each target's predictions per player and position."""
    return audits.prediction_errors(_model_pipeline(spark, data_dir).predictions)


# ---------------------------------------------------------------- report views


# ---------------------------------------------------------------- stateful jobs
# Each call works in a fresh folder under the session's checkpoint folder; pass a
# stable folder to the underlying functions to resume an earlier run.


def _fresh(spark: SparkSession, name: str) -> str:
    from courtcast.session import scratch_path
    return scratch_path(spark, name)


def backtest_walk_forward(spark: SparkSession, data_dir: str, cutoffs: list | None = None) -> DataFrame:
    """Out-of-sample error of models refitted at each season start, scored on that season."""
    return backtest.walk_forward(_model_pipeline(spark, data_dir).model_features, spark, cutoffs)


def betting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and profit per market from betting out-of-sample forecasts at the posted prices."""
    p = _model_pipeline(spark, data_dir)
    return betting.build_betting_backtest(p.line_history, p.game_logs, backtest.out_of_sample(p.model_features)[0])


def bet_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected profit of betting over or under each upcoming line."""
    p = _model_pipeline(spark, data_dir)
    return betting.build_bet_value(p.predictions, p.lines_with_fallback, backtest.out_of_sample(p.model_features)[0])


def line_recent_hit_rate(spark: SparkSession, data_dir: str, last_n: int = 10) -> DataFrame:
    """Each current line against the player's last ``last_n`` games: average and over rate."""
    p = Pipeline(spark, data_dir)
    return audits.line_recent_hit_rate(p.lines_with_fallback, p.game_logs, last_n)
