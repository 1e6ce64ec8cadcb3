"""The forecasting pipeline as lazily built, shared stages.

``Pipeline`` wires the stages together over one folder of landed tables. Each
stage is a DataFrame plan built on first use. Two are materialised in the shared
checkpoint folder: the feature table, because four passes of the model fit read
it, and the lines of the latest crawl, because several stages need them. Stage parameters are the defaults a refresh
uses; callers override them through the constructor.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast import schemas
from courtcast.functions import scalars as S
from courtcast.operators import ridge
from courtcast.plans import landing, markets, models, reports
from courtcast.plans.timeline import build_timeline
from courtcast.session import scratch_path, session_time_zone, unique_name
from courtcast.sources.landed import Landed


class Pipeline:
    """Stages of one forecasting run over a folder of landed tables.

    ``season``, ``min_limit`` and ``gp_limit`` set the roster; ``seasons`` limits the
    game logs to some start years; ``model_dir`` names where model tables go. Without
    ``whole_rows`` the model features and predictions have just the timeline columns that
    models and reports read.
    """

    def __init__(self, spark: SparkSession, data_dir: str, season: int | None = None,
                 min_limit: float = 500, gp_limit: int = 30, seasons=None,
                 model_dir: str | None = None, whole_rows: bool = True):
        self.spark = spark
        self.landed = Landed(spark, data_dir)
        self.season = season
        self.min_limit = min_limit
        self.gp_limit = gp_limit
        self.seasons = seasons
        self._model_dir = model_dir
        self.columns = schemas.TIMELINE_COLUMNS if whole_rows else schemas.MODEL_COLUMNS

    # ------------------------------------------------------------ landing
    @cached_property
    def eligible_players(self) -> DataFrame:
        return landing.build_eligible_players(self.landed.player_totals, self.season,
                                              self.min_limit, self.gp_limit)

    @cached_property
    def game_logs(self) -> DataFrame:
        return landing.build_game_logs(self.landed.box_scores, self.landed.teams, self.seasons)

    # ------------------------------------------------------------ markets
    @cached_property
    def fresh_lines(self) -> DataFrame:
        """Lines posted in the latest crawl; its pages are read once for all that need them."""
        lines = markets.fresh_lines(self.landed.odds_pages, self.landed.markets)
        return models.persist(lines.select(*markets.LINE_COLUMNS), "fresh_lines")

    @cached_property
    def lines_with_fallback(self) -> DataFrame:
        return markets.combine_with_fallback(self.fresh_lines, self.landed.markets, self.landed.line_snapshots)

    @cached_property
    def prop_lines(self) -> DataFrame:
        return markets.build_prop_lines(self.lines_with_fallback)

    @cached_property
    def upcoming_matchups(self) -> DataFrame:
        return markets.build_upcoming_matchups(self.landed.odds_pages, self.spark)

    @cached_property
    def line_history(self) -> DataFrame:
        return markets.build_line_history(self.landed.odds_pages, self.landed.markets, self.spark)

    @cached_property
    def as_of(self):
        """UTC date of the earliest fetch of the latest crawl (a scalar subquery)."""
        pages = self.landed.odds_pages
        latest = pages.select(F.max("crawl_id")).scalar()
        return pages.where(F.col("crawl_id") == latest).select(
            S.utc_date(F.min("fetched_at"), session_time_zone(self.spark))).scalar()

    # ------------------------------------------------------------ modelling
    @cached_property
    def timeline(self) -> DataFrame:
        return build_timeline(self.game_logs, self.eligible_players, self.prop_lines,
                              self.upcoming_matchups)

    @cached_property
    def features(self) -> DataFrame:
        return models.persist(models.build_feature_table(self.timeline))

    @cached_property
    def model_features(self) -> DataFrame:
        return models.persist(models.build_packed_features(self.timeline, self.columns))

    @cached_property
    def spec(self) -> ridge.RidgeSpec:
        return models.model_spec()

    @cached_property
    def fitted(self) -> ridge.RidgeFit:
        return ridge.fit(models.training_rows(self.model_features), self.spark, self.spec)

    @cached_property
    def model_dir(self) -> str:
        """A new folder for this run's model table (under ``model_dir`` when given)."""
        if self._model_dir:
            return f"{self._model_dir.rstrip('/')}/{unique_name('models')}"
        return scratch_path(self.spark, "models")

    @cached_property
    def model_table(self) -> DataFrame:
        """The fitted model table, written once and read back for scoring."""
        table = ridge.model_table(self.spark, self.fitted, self.spec)
        table.coalesce(1).write.parquet(self.model_dir)
        return self.spark.read.schema(ridge.MODEL_SCHEMA).parquet(self.model_dir)

    @cached_property
    def predictions(self) -> DataFrame:
        scored = ridge.score(self.model_features, self.model_table, self.spec)
        return scored.select(*self.columns, *[f"{t}_PREDICT" for t in schemas.TARGETS])

    # ------------------------------------------------------------ reports
    @cached_property
    def season_cutoffs(self) -> DataFrame:
        return reports.build_season_cutoffs(self.timeline)

    @cached_property
    def predicted_stats(self) -> DataFrame:
        return reports.build_predicted_stats(self.predictions)

    @cached_property
    def best_bet(self) -> DataFrame:
        return reports.build_best_bet(self.predictions, self.prop_lines)
