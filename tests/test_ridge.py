"""Grouped ridge regression against direct NumPy solves and brute-force refits."""

import numpy as np
import pandas as pd
import pytest

from courtcast.operators import ridge


def brute(X, y, alphas):
    def solve(X, y, a):
        xm, ym = X.mean(0), y.mean()
        b = np.linalg.solve((X - xm).T @ (X - xm) + a * np.eye(X.shape[1]), (X - xm).T @ (y - ym))
        return ym - xm @ b, b
    errs = []
    for a in alphas:
        e = []
        for i in range(len(y)):
            m = np.ones(len(y), bool)
            m[i] = False
            b0, b = solve(X[m], y[m], a)
            e.append(y[i] - b0 - X[i] @ b)
        errs.append(float(np.mean(np.square(e))))
    best = alphas[int(np.argmin(errs))]
    return best, errs, solve(X, y, best)


def test_single_feature_golden(spark):
    df = spark.createDataFrame([("G", 1.0, 2.0), ("G", 2.0, 4.0), ("G", 3.0, 6.0)],
                               "POSITION string, x double, y double")
    spec = ridge.RidgeSpec(numeric=["x"], categoricals=[], targets=["y"], alphas=[2.0])
    fit = ridge.fit(df, spark, spec)
    (row,) = ridge.model_table(spark, fit, spec).collect()
    assert row.coef == pytest.approx([1.0]) and row.intercept == pytest.approx(2.0)
    assert row.loo_mse == pytest.approx(3.84)
    scored = ridge.score(df, ridge.model_table(spark, fit, spec), spec).orderBy("x").collect()
    assert [r.y_PREDICT for r in scored] == pytest.approx([3.0, 4.0, 5.0])


@pytest.mark.parametrize("tasks", [3, 40])
def test_matches_brute_force(spark, tasks):
    rng = np.random.default_rng(0)
    rows = []
    for g, n in (("A", 40), ("B", 25)):
        for i in range(n):
            x1 = float(rng.normal(5, 2))
            x2 = None if i % 7 == 0 else float(rng.normal(-3, 1))
            cat = ["p", "q", "r"][i % 3] if i % 5 else None
            y1 = 2 * x1 + (x2 or 0) + float(rng.normal())
            y2 = None if i % 9 == 0 else x1 - float(rng.normal())
            rows.append((g, x1, x2, cat, y1, y2))
    df = spark.createDataFrame(rows, "POSITION string, x1 double, x2 double, c string, "
                                     "y1 double, y2 double").repartition(tasks)
    alphas = [0.1, 1.0, 10.0]
    spec = ridge.RidgeSpec(numeric=["x1", "x2"], categoricals=["c"], targets=["y1", "y2"], alphas=alphas)
    fit = ridge.fit(df, spark, spec)
    models = ridge.model_table(spark, fit, spec)
    pdf = pd.DataFrame(rows, columns=["POSITION", "x1", "x2", "c", "y1", "y2"])
    for r in models.collect():
        sub = pdf[pdf.POSITION == r.POSITION]
        levels = sorted(sub.c.dropna().unique())
        X = np.column_stack([sub.x1, sub.x2.fillna(sub.x2.mean())]
                            + [(sub.c == lv).astype(float) for lv in levels])
        y = sub[r.target].to_numpy(float)
        keep = ~np.isnan(y)
        best, errs, (b0, b) = brute(X[keep], y[keep], alphas)
        assert r.alpha == best
        assert r.loo_mse == pytest.approx(min(errs), rel=1e-9)
        assert r.intercept == pytest.approx(b0, abs=1e-9)
        assert r.coef == pytest.approx(list(b), abs=1e-9)
        assert r.feature_names == ["x1", "x2"] + [f"c={lv}" for lv in levels]
    loo = fit.loo_table(spark, spec).collect()
    assert len(loo) == 2 * 2 * 3 and sum(r.chosen for r in loo) == 4


def test_unseen_level_and_missing_group(spark):
    train = spark.createDataFrame([("G", 1.0, "a", 1.0), ("G", 2.0, "b", 3.0), ("G", 3.0, "a", 4.0)],
                                  "POSITION string, x double, c string, y double")
    spec = ridge.RidgeSpec(numeric=["x"], categoricals=["c"], targets=["y"], alphas=[1.0])
    models = ridge.model_table(spark, ridge.fit(train, spark, spec), spec)
    (m,) = models.collect()
    coef = dict(zip(m.feature_names, m.coef))
    rows = spark.createDataFrame([("G", None, "zzz", None), ("C", 1.0, "a", None)],
                                 "POSITION string, x double, c string, y double")
    out = {r.POSITION: r.y_PREDICT for r in ridge.score(rows, models, spec).collect()}
    assert out["G"] == pytest.approx(m.intercept + coef["x"] * 2.0)
    assert out["C"] is None


def test_one_training_row_predicts_its_value(spark):
    df = spark.createDataFrame([("C", 1.0, 7.0)], "POSITION string, x double, y double")
    spec = ridge.RidgeSpec(numeric=["x"], categoricals=[], targets=["y"], alphas=[1.0])
    fit = ridge.fit(df, spark, spec)
    (m,) = ridge.model_table(spark, fit, spec).collect()
    assert m.alpha is None and m.loo_mse is None and m.intercept == 7.0 and m.coef == [0.0]
    assert fit.loo_table(spark, spec).count() == 0


def test_missing_targets_add_one_matrix_per_target(spark):
    """Any mix of missing targets needs no more than one sum per target beside the common one."""
    targets = ["y1", "y2", "y3", "y4"]
    rows = [("G", float(i), *(float(i + t) if i >> t & 1 else None for t in range(4))) for i in range(48)]
    df = spark.createDataFrame(rows, "POSITION string, x double, " + ", ".join(f"{t} double" for t in targets))
    spec = ridge.RidgeSpec(numeric=["x"], categoricals=[], targets=targets, alphas=[1.0])
    stats = ridge.gram_statistics(df, ridge.build_designs(df, spec), spec)
    assert len(stats) == len(targets) + 1
    for t, target in enumerate(targets):
        assert sum(r["n"] for r in stats if r["pattern"] >> t & 1) == sum(row[2 + t] is not None for row in rows)
