"""Grouped ridge models refitted at successive cut-offs, from running sums.

Rows are summed once, in the period between two cut-offs in which they fall. A model sees
everything before its cut-off, so its sums are those of all earlier periods. Means that fill
missing values change from one cut-off to the next; therefore the sums also cover indicators
of missing values, from which the sums of the filled and centred features follow by a linear
map. Training rows are never copied, whatever the number of cut-offs.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators import ridge

PART = "_part"
SEP = "|"


def part_of(period, group: str) -> str:
    return f"{period}{SEP}{group}"


def _map_to(design: ridge.GroupDesign, whole: ridge.GroupDesign, spec: ridge.RidgeSpec) -> np.ndarray:
    """From (features centred on all rows, missing indicators, all levels, one) to a cut-off's features."""
    size = len(spec.numeric)
    levels = [(c, level) for c in spec.categoricals for level in whole.levels[c]]
    own = [levels.index((c, level)) for c in spec.categoricals for level in design.levels[c]]
    moved = design.shift - whole.shift
    out = np.zeros((2 * size + len(levels) + 1, size + len(own)))
    out[:size, :size] = np.eye(size)
    out[size:2 * size, :size] = np.diag(moved)
    out[-1, :size] = -moved
    out[2 * size + np.array(own, int), size + np.arange(len(own))] = 1
    return out


def fit_at_cutoffs(rows: DataFrame, cutoffs: list, spec: ridge.RidgeSpec, period: str) -> ridge.RidgeFit:
    """One fit per cut-off and group, keyed by ``part_of(cutoff, group)``.

    ``period`` is the number of cut-offs that a row does not come before; the model of the
    k-th cut-off (from 0) is fitted on the rows with a period of k or less.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(period) < len(cutoffs)).withColumn(PART, F.concat_ws(SEP, F.col(period), F.col(spec.group)))
    sums = ridge.group_sums(rows, replace(spec, group=PART))
    groups = sorted({part.split(SEP, 1)[1] for part in sums})
    running: dict[tuple[int, str], ridge.GroupSums] = {}
    for g in groups:
        for k in range(len(cutoffs)):
            own = [s for s in (running.get((k - 1, g)), sums.get(part_of(k, g))) if s]
            if own:
                running[k, g] = sum(own[1:], own[0])
    whole = {g: running[len(cutoffs) - 1, g].design(spec) for g in groups}

    flags = [f"{c}__missing" for c in spec.numeric]
    wide = replace(spec, numeric=[*spec.numeric, *flags], group=PART, flagged=True)
    wide_designs = {part: ridge.GroupDesign(np.append(whole[g].numeric_means, np.zeros(len(flags))), whole[g].levels)
                    for part in sums for g in [part.split(SEP, 1)[1]]}
    parts: dict[tuple[str, int], list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]] = {}
    for row in ridge.gram_statistics(rows, wide_designs, wide):
        at, g = row["grp"].split(SEP, 1)
        size = len(row["sz"]) + 1
        square = np.empty((size, size))
        square[:-1, :-1] = np.reshape(row["zz"], (size - 1, size - 1))
        square[-1, :-1] = square[:-1, -1] = row["sz"]
        square[-1, -1] = row["n"]
        products = np.vstack([np.reshape(row["zy"], (size - 1, len(spec.targets))), row["sy"]])
        parts.setdefault((g, row["pattern"]), []).append((int(at), square, products, np.array(row["syy"])))

    designs, statistics, trains = {}, [], {}
    for (k, g), own in running.items():
        key = part_of(cutoffs[k], g)
        designs[key] = own.design(spec)
        for at in range(k + 1):
            trains.setdefault(part_of(at, g), []).append(key)
        to = _map_to(designs[key], whole[g], spec)
        for pattern in [p for group, p in parts if group == g]:
            earlier = [x[1:] for x in parts[g, pattern] if x[0] <= k]
            if earlier:
                square, products, squares = (sum(x) for x in zip(*earlier))
                statistics.append({"grp": key, "pattern": pattern, "n": int(square[-1, -1]), "sz": to.T @ square[:, -1],
                                   "zz": to.T @ square @ to, "zy": to.T @ products, "sy": products[-1], "syy": squares})
    decomps, systems = ridge.solve_systems(statistics, designs, spec)
    loo = ridge.loo_errors(rows, spark, designs, decomps, systems, replace(spec, group=PART), trains)
    return ridge.RidgeFit(designs, decomps, systems, loo)
