"""Physical-plan checks: no row-at-a-time Python, shared window exchange, pruned scans."""

import re

from courtcast.plans import models
from courtcast.plans.markets import build_page_markets
from courtcast.plans.pipeline import Pipeline


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_windows_add_no_exchange(spark, sf0001):
    """The box scores are shuffled once, by player; all 140 window features reuse it."""
    p = Pipeline(spark, sf0001)
    timeline_plan = plan_text(p.timeline)
    text = plan_text(models.build_feature_table(p.timeline))
    assert text.count("Exchange") == timeline_plan.count("Exchange"), text
    assert not re.search(r"Exchange hashpartitioning\(POSITION", text)
    assert len(re.findall(r"Exchange hashpartitioning\(PLAYER_ID#\d+L?, \d+\), REPARTITION", text)) == 2
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_has_no_python_row_udf(spark, sf0001):
    p = Pipeline(spark, sf0001)
    text = plan_text(p.best_bet)
    assert "BatchEvalPython" not in text


def test_box_score_scan_is_pruned(spark, sf0001):
    p = Pipeline(spark, sf0001)
    scans = [s for s in p.game_logs._jdf.queryExecution().executedPlan().toString().split("\n")
             if "box_scores" in s]
    assert scans and all("FANTASY_PTS" not in s and "VIDEO_AVAILABLE" not in s for s in scans)


def exchange_inputs(spark, df) -> list[str]:
    """The Input line of every Exchange node in the formatted plan."""
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    return [b for b in blocks if re.match(r"\(\d+\) (Exchange|ShuffleQueryStage)", b)]


def test_html_is_never_shuffled(spark, sf0001):
    """Pages are parsed where they are read, also when no table is small enough to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        p = Pipeline(spark, sf0001)
        page_markets = build_page_markets(p.landed.odds_pages, p.landed.markets)
        for df in (p.lines_with_fallback, p.line_history, p.upcoming_matchups, page_markets):
            blocks = exchange_inputs(spark, df)
            assert blocks
            for b in blocks:
                assert not re.search(r"\bhtml#", b), b
    finally:
        spark.conf.set(name, before)


def test_games_are_moved_once_on_the_way_to_the_models(spark, sf0001):
    """Also when no table is small enough to broadcast, the box scores are shuffled by player alone."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        p = Pipeline(spark, sf0001)
        moved = [b for b in exchange_inputs(spark, models.build_packed_features(p.timeline)) if re.search(r"\bPLUS_MINUS#", b)]
    finally:
        spark.conf.set(name, before)
    assert len(moved) == 1, moved


def test_posted_lines_are_read_from_the_pages_once(spark, sf0001):
    assert "MapInArrow" not in plan_text(Pipeline(spark, sf0001).prop_lines)
