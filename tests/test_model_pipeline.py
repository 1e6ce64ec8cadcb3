"""The full prediction stage against a direct NumPy fit of the same features."""

import numpy as np
import pytest

from courtcast import schemas
from courtcast.plans.pipeline import Pipeline
from courtcast.plans.series import FEATURES_CTE_SQL
from oracle import duckdb_frame


def numpy_predictions(feat, alphas):
    """Per position and target: impute, one-hot, choose α by brute-force LOO, predict all rows."""
    names = schemas.window_feature_names()
    out = {}
    for pos, g in feat.groupby("POSITION"):
        train = g[g.FUTURE_GAME == 0]
        means = train[names].mean()
        X = g[names].fillna(means).fillna(0.0).to_numpy(float)
        blocks = [X]
        for c in schemas.CATEGORICALS:
            vals = g[c].astype("Int64").astype(str) if c == "PLAYOFFS" else g[c]
            levels = sorted(train[c].dropna().astype(str).unique()) if c != "PLAYOFFS" else sorted(
                train[c].dropna().astype(int).astype(str).unique())
            blocks.append(np.column_stack([(vals == lv).to_numpy(float) for lv in levels]))
        X = np.hstack(blocks)
        is_train = (g.FUTURE_GAME == 0).to_numpy()
        for t in schemas.TARGETS:
            y = g[t].to_numpy(float)
            m = is_train & ~np.isnan(y)
            Xt, yt = X[m], y[m]
            xm, ym = Xt.mean(0), yt.mean()
            Xc = Xt - xm
            lam, U = np.linalg.eigh(Xc.T @ Xc)
            lam = np.clip(lam, 0, None)
            c = U.T @ (Xc.T @ (yt - ym))
            R = Xc @ U
            best = None
            for a in alphas:
                inv = 1 / (lam + a)
                fit = R @ (c * inv)
                h = 1 / len(yt) + (R * R) @ inv
                mse = np.mean(((yt - ym - fit) / (1 - h)) ** 2)
                if best is None or mse < best[0]:
                    best = (mse, a)
            beta = U @ (c / (lam + best[1]))
            pred = ym + (X - xm) @ beta
            for key, p in zip(zip(g.PLAYER_ID, g.GAME_DATE.astype(str), g.FUTURE_GAME), pred):
                out[(pos, t) + key] = p
    return out


def test_predictions_match_numpy(spark, sf0001):
    p = Pipeline(spark, sf0001)
    got = p.predictions.toPandas()
    feat = duckdb_frame(FEATURES_CTE_SQL + " SELECT * FROM features", sf0001)
    want = numpy_predictions(feat, schemas.ALPHAS)
    n = 0
    for r in got.itertuples(index=False):
        for t in schemas.TARGETS:
            key = (r.POSITION, t, r.PLAYER_ID, str(r.GAME_DATE), r.FUTURE_GAME)
            assert getattr(r, f"{t}_PREDICT") == pytest.approx(want[key], rel=1e-6, abs=1e-6)
            n += 1
    assert n == len(got) * 6 and len(got) > 0


def test_ridge_fit_fixed_penalty_matches_numpy(spark, sf0001):
    from courtcast.plans import queries
    feat = duckdb_frame(FEATURES_CTE_SQL + " SELECT * FROM features WHERE FUTURE_GAME = 0", sf0001)
    names = schemas.window_feature_names()
    for r in queries.ridge_fit(spark, sf0001, "PTS", 1.0).collect():
        g = feat[feat.POSITION == r.POSITION]
        X = g[names].fillna(g[names].mean()).fillna(0.0).to_numpy(float)
        blocks = [X]
        for c in schemas.CATEGORICALS:
            vals = g[c].astype(int).astype(str) if c == "PLAYOFFS" else g[c]
            blocks += [np.column_stack([(vals == lv).to_numpy(float) for lv in sorted(vals.dropna().unique())])]
        X = np.hstack(blocks)
        y = g["PTS"].to_numpy(float)
        m = ~np.isnan(y)
        X, y = X[m], y[m]
        xm, ym = X.mean(0), y.mean()
        beta = np.linalg.solve((X - xm).T @ (X - xm) + np.eye(X.shape[1]), (X - xm).T @ (y - ym))
        assert r.n == len(y)
        assert r.coef == pytest.approx(list(beta), abs=1e-6)
        assert r.intercept == pytest.approx(ym - xm @ beta, abs=1e-6)
