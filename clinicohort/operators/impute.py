"""Model-based imputation: ridge regression per column, chained rounds, nearest neighbours.

Ridge fits need only means and cross-products of the predictors, so each fit is one aggregate
pass over the data; the small normal-equation system is solved on the driver and the prediction
is applied back as a Column expression (no Python in the per-row path).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicohort.config import ship_package
from clinicohort.functions.values import col, nan_to_null
from clinicohort.operators.neighbors import masked_knn


def _solve_ridge(xtx: np.ndarray, xty: np.ndarray, alpha: float) -> np.ndarray:
    p = xtx.shape[0]
    return np.linalg.solve(xtx + alpha * np.eye(p), xty)


def ridge_impute(df: DataFrame, features: Sequence[str], alpha: float = 0.1) -> DataFrame:
    """Fill each listed feature's gaps with a ridge prediction from the other features.

    Order: least to most missing. Predictors are standardised over the fitting rows and their
    remaining gaps mean-filled; a column without a varying predictor is filled with its mean.
    Observed cells never change."""
    features = list(features)
    work = df.withColumns({f: nan_to_null(f) for f in features})
    missing = work.agg(*[F.count_if(col(f).isNull()).alias(f) for f in features]).first().asDict()
    order = sorted(features, key=lambda f: (missing[f], features.index(f)))
    for target in order:
        if missing[target] == 0:
            continue
        others = [f for f in features if f != target]
        fit_rows = work.filter(col(target).isNotNull())
        stats_row = fit_rows.agg(
            F.count(F.lit(1)).alias("n"), F.avg(col(target)).alias("ty"),
            *[F.avg(col(o)).alias(f"m{i}") for i, o in enumerate(others)],
        ).first()
        n = stats_row["n"]
        if not n:
            continue
        means = [stats_row[f"m{i}"] for i in range(len(others))]
        usable = [i for i, m in enumerate(means) if m is not None]
        filled = {others[i]: F.coalesce(col(others[i]), F.lit(means[i])) for i in usable}
        if usable:
            sd_row = fit_rows.agg(*[F.stddev_pop(filled[others[i]]).alias(f"s{i}") for i in usable]).first()
            sds = {i: sd_row[f"s{i}"] for i in usable}
            usable = [i for i in usable if sds[i] and sds[i] > 0]
        if not usable:
            work = work.withColumn(target, F.coalesce(col(target), F.lit(stats_row["ty"])))
            continue
        z = {i: (filled[others[i]] - F.lit(means[i])) / F.lit(sds[i]) for i in usable}
        y = col(target) - F.lit(stats_row["ty"])
        sums = [F.sum(z[i] * z[j]).alias(f"g{i}_{j}") for a, i in enumerate(usable) for j in usable[a:]]
        sums += [F.sum(z[i] * y).alias(f"c{i}") for i in usable]
        row = fit_rows.agg(*sums).first()
        p = len(usable)
        xtx = np.zeros((p, p))
        for a, i in enumerate(usable):
            for b in range(a, p):
                j = usable[b]
                xtx[a, b] = xtx[b, a] = row[f"g{i}_{j}"]
        xty = np.array([row[f"c{i}"] for i in usable])
        beta = _solve_ridge(xtx, xty, alpha)
        pred = F.lit(float(stats_row["ty"]))
        for coef, i in zip(beta, usable):
            pred = pred + F.lit(float(coef)) * z[i]
        work = work.withColumn(target, F.coalesce(col(target), pred))
    return work


ROWS_PER_TASK = 100_000
ROWS_PER_BLOCK = 4096
#: Columns fitted in one pass; it sums the rows of each of their gap patterns apart, so at most 2 to this power matrices.
COLUMNS_PER_PASS = 6


def _block(values: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled columns with gaps at their mean, a last line of ones, and which cells were observed."""
    seen = ~np.isnan(values)
    x = np.where(seen, (values - mean[:, None]) / scale[:, None], 0.0)
    return np.vstack([x, np.ones((1, x.shape[1]))]), seen


def _refill(x: np.ndarray, seen: np.ndarray, fits: Sequence[tuple[int, np.ndarray]]) -> None:
    """Fill the gaps of one column after another in place, each from the then current others."""
    for target, beta in fits:
        np.copyto(x[target], beta @ x, where=~seen[target])


def _fit_in_turn(group: Sequence[int], sums: dict[int, np.ndarray], alpha: float) -> list[tuple[int, np.ndarray]]:
    """Ridge fits of the columns ``group``, each after the gaps of those before it were filled.

    ``sums`` has the cross-products of the rows per gap pattern: bit k is set where column k of the group was observed.
    Filling a column is linear in the others, so its effect on the cross-products follows without another pass."""
    size = len(next(iter(sums.values())))
    fits = []
    for k, target in enumerate(group):
        known = sum(g for p, g in sums.items() if p >> k & 1)
        others = [j for j in range(size) if j != target]
        penalty = alpha * np.diag([1.0] * (size - 2) + [0.0])
        beta = np.zeros(size)
        beta[others] = np.linalg.solve(known[np.ix_(others, others)] + penalty, known[others, target])
        fits.append((target, beta))
        step = np.eye(size)
        step[target] = beta
        sums = {p: g if p >> k & 1 else step @ g @ step.T for p, g in sums.items()}
    return fits


def iterative_impute(
    df: DataFrame,
    features: Sequence[str],
    max_rounds: int = 10,
    tolerance: float = 1e-3,
    alpha: float = 1.0,
) -> tuple[DataFrame, int, float]:
    """Chained ridge imputation: start from column means, then in each round take the columns with gaps
    in turn, regress each on the current others over its observed rows, and refresh its missing cells.
    Stops when no filled cell moves by more than ``tolerance`` x the column's observed range.

    Columns are scaled by their range. A pass over blocks of rows sums the cross-products that several columns'
    fits need. The blocks are kept on disk for one round; the imputed frame recomputes its cells from all fits.
    Returns that frame, the rounds run and the last largest relative change."""
    ship_package(df.sparkSession)
    base = df.withColumns({f: nan_to_null(f) for f in features})
    first = base.agg(*[fn(col(f)).alias(f"{name}{i}") for i, f in enumerate(features)
                       for name, fn in (("m", F.avg), ("lo", F.min), ("hi", F.max), ("n", F.count))],
                     F.count(F.lit(1)).alias("rows")).first()
    active = [i for i in range(len(features)) if first[f"n{i}"]]
    names = [features[i] for i in active]
    q = len(active)
    mean = np.array([first[f"m{i}"] for i in active], float)
    scale = np.array([(first[f"hi{i}"] - first[f"lo{i}"]) or 1.0 for i in active], float)
    gaps = [t for t, i in enumerate(active) if first[f"n{i}"] < first["rows"]]
    if not gaps:
        return base, 0, 0.0
    numbers = [col(f).cast("double").alias(f"x{t}") for t, f in enumerate(names)]
    layout = "x binary, seen binary, moved double"

    def packed(x: np.ndarray, seen: np.ndarray, moved: float) -> pd.DataFrame:
        return pd.DataFrame({"x": [x.tobytes()], "seen": [seen.tobytes()], "moved": [moved]})

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for pdf in batches:
            for x, seen in zip(pdf["x"], pdf["seen"]):
                yield np.frombuffer(x).reshape(q + 1, -1).copy(), np.frombuffer(seen, bool).reshape(q, -1)

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), ROWS_PER_BLOCK):
                yield packed(*_block(pdf.iloc[at : at + ROWS_PER_BLOCK].to_numpy(float).T, mean, scale), 0.0)

    def cross_products(blocks: DataFrame, group: list[int], fits: list) -> dict[int, np.ndarray]:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total: dict[int, np.ndarray] = {}
            for x, seen in unpacked(batches):
                _refill(x, seen, fits)
                pattern = (1 << np.arange(len(group))) @ seen[group]
                for p in np.unique(pattern).tolist():
                    rows = x[:, pattern == p]
                    total[p] = total.get(p, 0.0) + rows @ rows.T
            yield pd.DataFrame({"pattern": list(total), "g": [g.ravel() for g in total.values()]})

        parts = blocks.select("x", "seen").mapInPandas(sums, "pattern int, g array<double>").groupBy("pattern")
        added = parts.agg(Summarizer.sum(array_to_vector("g")).alias("s")).select("pattern", vector_to_array("s").alias("s"))
        return {r["pattern"]: np.array(r["s"]).reshape(q + 1, q + 1) for r in added.collect()}

    def moved_on(blocks: DataFrame, fits: list) -> DataFrame:
        def refill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for x, seen in unpacked(batches):
                before = x.copy()
                _refill(x, seen, fits)
                yield packed(x, seen, float(np.abs(x - before).max()))

        return blocks.mapInPandas(refill, layout).persist(StorageLevel.DISK_ONLY)

    blocks = base.select(*numbers).mapInPandas(start, layout).repartition(1 + first["rows"] // ROWS_PER_TASK)
    blocks = blocks.persist(StorageLevel.DISK_ONLY)
    all_fits: list[tuple[int, np.ndarray]] = []
    for rounds in range(1, max_rounds + 1):
        fits: list[tuple[int, np.ndarray]] = []
        for at in range(0, len(gaps), COLUMNS_PER_PASS):
            group = gaps[at : at + COLUMNS_PER_PASS]
            fits += _fit_in_turn(group, cross_products(blocks, group, list(fits)), alpha)
        all_fits += fits
        refreshed = moved_on(blocks, fits)
        change = refreshed.agg(F.max("moved").alias("c")).first()["c"]
        blocks.unpersist()
        blocks = refreshed
        if change <= tolerance:
            break
    blocks.unpersist()

    @F.pandas_udf(", ".join(f"x{t} double" for t in range(q)))
    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        x, seen = _block(rows.to_numpy(float).T, mean, scale)
        for at in range(0, len(rows), ROWS_PER_BLOCK):
            part = np.ascontiguousarray(x[:, at : at + ROWS_PER_BLOCK])
            _refill(part, seen[:, at : at + ROWS_PER_BLOCK], all_fits)
            x[:, at : at + ROWS_PER_BLOCK] = part
        return pd.DataFrame((x[:q] * scale[:, None] + mean[:, None]).T, columns=rows.columns)

    imputed = base.withColumn("_filled", filled(F.struct(*numbers)))
    return imputed.withColumns({f: F.coalesce(col(f), F.col(f"_filled.x{t}")) for t, f in enumerate(names)}).drop("_filled"), rounds, change


def knn_impute(df: DataFrame, features: Sequence[str], k: int = 5, key_col: str = "subject_id") -> DataFrame:
    """Fill each missing feature with the mean of that feature over the ``k`` nearest rows that have
    it (distance over jointly observed features, scaled by sqrt(d / used); ties by smaller key).
    Distances use the original values; observed cells never change."""
    features = list(features)
    base = df.withColumn("rid", col(key_col).cast("long")).withColumns({f: nan_to_null(f) for f in features})
    out = base
    for f in features:
        queries = base.filter(col(f).isNull())
        candidates = base.filter(col(f).isNotNull())
        others = [o for o in features if o != f]
        nb = masked_knn(queries.select("rid", *others), candidates.select("rid", *others), others, k)
        vals = candidates.select(F.col("rid").alias("ckey"), col(f).alias("_v"))
        fill = nb.join(vals, "ckey").groupBy("qkey").agg(F.avg("_v").alias(f"_fill_{f}"))
        out = out.join(fill.withColumnRenamed("qkey", "rid"), "rid", "left").withColumn(
            f, F.coalesce(col(f), F.col(f"_fill_{f}"))
        ).drop(f"_fill_{f}")
    return out.drop("rid")
