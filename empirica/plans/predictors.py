"""Industry return predictors and penalised predictor selection.

The predictor panel joins month-keyed factor and macro tables (one row per
month, broadcast) to industry returns.  Model work is grouped: a group is
one industry (and fold), bounded by the length of the monthly calendar, and
each group's Gram matrix, scaling and penalised solves run in one
``applyInPandas`` task.  The 100 x 3 penalty grid, the folds and the ten
industries are spread over tasks as separate groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empirica.operators.moments import standardized_moments
from empirica.operators.penalized import elastic_net, elastic_net_path, ridge, standardize
from empirica.plans import inputs
from empirica.sources.files import MACRO_COLUMNS, macro_predictor_table
from empirica.sources.schemas import INDUSTRIES
from empirica.sources.tables import read_source, stage

FACTOR_COLUMNS = ["factor_ff_mkt_excess", "factor_ff_smb", "factor_ff_hml", "factor_ff_rf",
                  "factor_q_me", "factor_q_ia", "factor_q_roe", "factor_q_eg"]
MACRO_PREFIXED = [f"macro_{m}" for m in MACRO_COLUMNS]
PRODUCTS = [(m, f) for m in MACRO_PREFIXED for f in FACTOR_COLUMNS]
FEATURES = FACTOR_COLUMNS + MACRO_PREFIXED + [f"{m}:{f}" for m, f in PRODUCTS]

HOLDOUT_INDUSTRY = "manuf"
HOLDOUT_CUTOFF = "2011-12-01"
HOLDOUT_ALPHA = 0.007
TEST_MONTHS, MAX_TRAIN_MONTHS = 48, 60
PATH_ALPHAS = [10 ** (-5 + 10 * i / 99) for i in range(100)]
GRID_ALPHAS = [10 ** (-6 + 8 * i / 99) for i in range(100)]
GRID_RATIOS = [0.0, 0.5, 1.0]


def build_predictor_panel(industries: DataFrame, ff: DataFrame, q: DataFrame,
                          macro: DataFrame) -> DataFrame:
    long = industries.unpivot(["month"], INDUSTRIES, "industry", "ret")
    ffp = ff.select("month", *[F.col(c).alias(f"factor_ff_{c}")
                               for c in ("mkt_excess", "smb", "hml", "rf")])
    qp = q.select("month", *[F.col(c).alias(f"factor_q_{c}") for c in ("me", "ia", "roe", "eg")])
    mp = macro.select("month", *[F.col(c).alias(f"macro_{c}") for c in MACRO_COLUMNS])
    joined = long.join(F.broadcast(ffp), "month").join(F.broadcast(qp), "month") \
        .join(F.broadcast(mp), "month")
    out = joined.select("month", "industry",
                        (F.col("ret") - F.col("factor_ff_rf")).alias("ret_excess"),
                        *FACTOR_COLUMNS, *MACRO_PREFIXED)
    return out.dropna()


def _panel(spark: SparkSession, src: str) -> DataFrame:
    return build_predictor_panel(inputs.industries(spark, src), inputs.monthly_factors(spark, src),
                                 inputs.q_factors(spark, src), inputs.macro(spark, src))


def with_feature_array(panel: DataFrame) -> DataFrame:
    """(month, industry, y, x): x holds the 125 features in FEATURES order."""
    terms = [f"`{c}`" for c in FACTOR_COLUMNS + MACRO_PREFIXED] + \
        [f"`{m}` * `{f}`" for m, f in PRODUCTS]
    return panel.select("month", "industry", F.col("ret_excess").alias("y"),
                        F.expr(f"array({', '.join(terms)})").alias("x"))


def predictor_panel(spark: SparkSession, src: str) -> DataFrame:
    """Industry-month excess returns with prefixed factor and macro predictors."""
    return _panel(spark, src)


def interaction_features(spark: SparkSession, src: str) -> DataFrame:
    """Long form of the 125 features (8 factors, 13 macro, 104 products)."""
    wide = with_feature_array(_panel(spark, src))
    names = F.array(*[F.lit(n) for n in FEATURES])
    return wide.select("month", "industry", F.explode(F.arrays_zip(
        names.alias("feature"), F.col("x").alias("value"))).alias("f")).select(
        "month", "industry", "f.feature", "f.value")


def fold_table(months: DataFrame, test: int = TEST_MONTHS,
               max_train: int = MAX_TRAIN_MONTHS) -> DataFrame:
    """(fold, month, role) for rolling time-ordered folds over distinct months.

    floor(n / test) - 1 folds; test blocks end at the last month, each fold
    trains on at most ``max_train`` months right before its test block.
    """
    spark = months.sparkSession
    # Distinct months of a monthly calendar: a small, bounded ordered pass.
    pos = months.select("month").distinct().withColumn(
        "pos", F.row_number().over(Window.orderBy("month")))
    n = pos.count()
    k = n // test - 1
    spans = []
    for fold in range(1, k + 1):
        t0 = n - (k - fold + 1) * test + 1
        spans.append((fold, "train", max(1, t0 - max_train), t0 - 1))
        spans.append((fold, "test", t0, t0 + test - 1))
    folds = spark.createDataFrame(spans, "fold int, role string, lo int, hi int") if spans else \
        spark.createDataFrame([], "fold int, role string, lo int, hi int")
    joined = pos.join(F.broadcast(folds), (F.col("pos") >= F.col("lo")) & (F.col("pos") <= F.col("hi")))
    return joined.select("fold", "month", "role")


def time_series_folds(spark: SparkSession, src: str) -> DataFrame:
    """Rolling train and test folds over the months of the predictor panel."""
    return fold_table(_panel(spark, src))


def _matrix(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    X = np.array(pdf["x"].tolist(), dtype=float)
    return X, pdf["y"].to_numpy(dtype=float)


def _gram(X, y):
    n = len(y)
    return X.T @ X / n, X.T @ y / n


def _design(pdf: pd.DataFrame) -> np.ndarray:
    return np.column_stack(_matrix(pdf))


def elastic_net_holdout(spark: SparkSession, src: str) -> DataFrame:
    """Lasso fitted on manufacturing's early months; fitted and realised returns."""
    rows = stage(with_feature_array(_panel(spark, src)).where(F.col("industry") == HOLDOUT_INDUSTRY), "holdout")
    train = rows.where(F.col("month") < F.lit(HOLDOUT_CUTOFF).cast("date"))
    mean, scale, _, G, c, _ = standardized_moments(train, _design, len(FEATURES))
    b = elastic_net(G, c, HOLDOUT_ALPHA, 0.0)

    def predict(batches):
        for pdf in batches:
            if len(pdf):
                X, y = _matrix(pdf)
                yield pd.DataFrame({"month": pdf["month"], "fitted": (X - mean) / scale @ b, "realized": y})
    return rows.mapInPandas(predict, "month date, fitted double, realized double")


def regularization_path(spark: SparkSession, src: str) -> DataFrame:
    """Lasso and ridge coefficients of the manufacturing model on 100 penalties, solved in parallel."""
    rows = stage(with_feature_array(_panel(spark, src)).where(F.col("industry") == HOLDOUT_INDUSTRY), "holdout")
    p = len(FEATURES)
    _, _, _, G, c, n = standardized_moments(rows, _design, p)

    def solve(batches):
        for pdf in batches:
            alphas = pdf["alpha"].to_numpy()
            found = {"lasso": elastic_net_path(G, c, alphas, 1.0),
                     "ridge": np.array([ridge(n * G, n * c, a) for a in alphas])}
            for model, coefs in found.items():
                yield pd.DataFrame({"model": model, "alpha": np.repeat(alphas, p),
                                    "feature": np.tile(FEATURES, len(alphas)), "coefficient": coefs.reshape(-1)})
    penalties = spark.createDataFrame([(a,) for a in PATH_ALPHAS], "alpha double")
    return penalties.mapInPandas(solve, "model string, alpha double, feature string, coefficient double")


def _fold_rows(spark: SparkSession, src: str, industry: str | None) -> DataFrame:
    panel = _panel(spark, src)
    rows = with_feature_array(panel)
    if industry is not None:
        rows = rows.where(F.col("industry") == industry)
    folds = fold_table(panel)
    # One row per fold and month: bounded by the calendar.
    return rows.join(F.broadcast(folds), "month")


def _fold_scores(pdf: pd.DataFrame, alphas: np.ndarray, ratios: list[float]) -> np.ndarray:
    """Test mean squared error per (mix, alpha) on one fold (train-only scaling).

    The Gram matrix of the standardised training rows is built once and
    shared by every mix; the result has one row per mix.
    """
    X, y = _matrix(pdf)
    train = (pdf["role"] == "train").to_numpy()
    Z, mean, sd = standardize(X[train])
    G, c = _gram(Z, y[train])
    Zt, _, _ = standardize(X[~train], mean, sd)
    out = []
    for ratio in ratios:
        coefs = elastic_net_path(G, c, alphas, ratio)
        resid = y[~train][None, :] - coefs @ Zt.T
        out.append((resid ** 2).mean(axis=1))
    return np.vstack(out)


def elastic_net_grid_search(spark: SparkSession, src: str) -> DataFrame:
    """Mean test RMSE over folds for 100 penalties x 3 mixes; ranked.

    Each fold's rows are shuffled to one group once and all mixes are scored
    there, so the fold data is not replicated per mix.
    """
    rows = _fold_rows(spark, src, HOLDOUT_INDUSTRY)
    alphas = np.array(GRID_ALPHAS)
    ratios = [float(r) for r in GRID_RATIOS]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        mse = _fold_scores(pdf, alphas, ratios)
        return pd.DataFrame({"fold": int(pdf["fold"].iloc[0]),
                             "alpha": np.tile(alphas, len(ratios)),
                             "l1_ratio": np.repeat(ratios, len(alphas)),
                             "rmse": np.sqrt(mse.reshape(-1))})
    scores = rows.groupBy("industry", "fold").applyInPandas(
        score, "fold int, alpha double, l1_ratio double, rmse double")
    mean = scores.groupBy("alpha", "l1_ratio").agg(F.avg("rmse").alias("mean_rmse"))
    # 300 grid points: ranking the small result needs no partitioning.
    rank = F.row_number().over(Window.orderBy("mean_rmse", "alpha", "l1_ratio"))
    return mean.withColumn("rank", rank.cast("int"))


PREFIXES = r"^(factor_ff_|factor_q_|macro_)"


def lasso_feature_selection(spark: SparkSession, src: str) -> DataFrame:
    """Per industry, features kept by a lasso tuned on time-series folds."""
    rows = _fold_rows(spark, src, None)
    alphas = np.array(GRID_ALPHAS)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        mse = _fold_scores(pdf, alphas, [1.0])[0]
        return pd.DataFrame({"industry": pdf["industry"].iloc[0], "fold": int(pdf["fold"].iloc[0]),
                             "alpha": alphas, "mse": mse})
    scores = rows.groupBy("industry", "fold").applyInPandas(
        score, "industry string, fold int, alpha double, mse double")
    mean = scores.groupBy("industry", "alpha").agg(F.avg("mse").alias("mse"))
    best = mean.groupBy("industry").agg(
        F.min(F.struct("mse", "alpha")).alias("b")).select("industry", F.col("b.alpha").alias("alpha"))
    full = with_feature_array(_panel(spark, src)).join(F.broadcast(best), "industry")

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        X, y = _matrix(pdf)
        Z, _, _ = standardize(X)
        G, c = _gram(Z, y)
        b = elastic_net(G, c, float(pdf["alpha"].iloc[0]), 0.0)
        keep = np.flatnonzero(b)
        return pd.DataFrame({"industry": pdf["industry"].iloc[0],
                             "feature": [FEATURES[i] for i in keep]})
    chosen = full.groupBy("industry").applyInPandas(refit, "industry string, feature string")
    return chosen.select("industry", F.regexp_replace("feature", PREFIXES, "").alias("feature"))


def predictability(predictors: DataFrame, market: DataFrame) -> DataFrame:
    """Regression of next month's market return on each predictor alone."""
    following = market.select(F.add_months("month", -1).alias("month"), F.col("mkt_excess").alias("y"))
    long = predictors.join(F.broadcast(following), "month").unpivot(["month", "y"], MACRO_COLUMNS, "predictor", "x")
    sums = long.groupBy("predictor").agg(
        F.count("*").alias("n"), (F.min("x") < F.max("x")).alias("varies"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"))
    slope = F.try_divide("sxy", "sxx")
    residual = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    error = F.sqrt(F.try_divide(F.try_divide(residual, F.col("n") - 2), F.col("sxx")))
    found = {"slope": slope, "t_stat": F.try_divide(slope, error), "r2": 1 - F.try_divide(residual, F.col("syy"))}
    usable = F.col("varies") & (F.col("n") >= 3)
    every = predictors.sparkSession.createDataFrame([(c,) for c in MACRO_COLUMNS], "predictor string")
    return every.join(sums, "predictor", "left").select(
        "predictor", *[F.when(usable, value).alias(name) for name, value in found.items()],
        F.coalesce("n", F.lit(0)).alias("n_months"))


def market_return_predictability(spark: SparkSession, src: str) -> DataFrame:
    """How well each macro predictor forecasts next month's market return."""
    macro = macro_predictor_table(read_source(spark, src, "macro_file"), lagged_price=True)
    return predictability(macro, inputs.monthly_factors(spark, src))
