"""Option valuation and learned pricing models on the quote table.

Black-Scholes values are column expressions.  The split is a hash of the
quote id and a seed, so it never depends on partitioning.  Learners train
on the training split: a random forest, two neural networks
trained data-parallel, and a lasso on degree-5 polynomial terms whose
252 x 252 Gram matrix is reduced in Spark.
"""

from __future__ import annotations

import functools
import itertools
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.functions.normal import normal_cdf, normal_values
from empirica.operators.forest import forest_predictions
from empirica.operators.moments import standardized_moments
from empirica.operators.neural import (Network, predict_frame, train_adam_averaged,
                                       train_lbfgs)
from empirica.operators.penalized import elastic_net
from empirica.sources.tables import read_source, stage

INPUTS = ["s", "k", "r", "t", "sigma"]
SPLIT_SEED = 42
TEST_SHARE_BASIS_POINTS = 100
FOREST_TREES = 50
FOREST_MIN_LEAF = 2000
FOREST_MIN_LEAF_SHARE = 0.004
POLY_DEGREE = 5
POLY_ALPHA = 0.01


def with_call_value(quotes: DataFrame, out: str) -> DataFrame:
    """Add the Black-Scholes value of each European call; null for missing or non-positive s, k, t, sigma.

    The two arguments of the normal distribution are columns of their own, so
    that each is computed once and not wherever it occurs.
    """
    ok = F.col("r").isNotNull() & (F.col("s") > 0) & (F.col("k") > 0) & (F.col("t") > 0) & (F.col("sigma") > 0)
    spread = F.col("sigma") * F.sqrt("t")
    return (quotes.withColumn("_d1", F.when(ok, F.log(F.col("s") / F.col("k")) / spread
                                            + F.col("r") * F.col("t") / spread + spread / 2))
            .withColumn("_d2", F.col("_d1") - spread)
            .withColumn(out, F.col("s") * normal_cdf("_d1") - F.col("k") * F.exp(-F.col("r") * F.col("t")) * normal_cdf("_d2"))
            .drop("_d1", "_d2"))


def implied_spreads(price: np.ndarray, forward: np.ndarray, strike: np.ndarray) -> np.ndarray:
    """Volatility times root of time at which a call on ``forward`` is worth ``price``.

    ``strike`` is discounted.  The value rises most steeply at the first guess,
    from where Newton's steps cannot overshoot; the bounds only guard against rounding.
    """
    distance = np.log(forward / strike)
    spread = np.maximum(np.sqrt(2 * np.abs(distance)), 1e-2)
    low, high = np.zeros_like(spread), np.full_like(spread, 100.0)
    for _ in range(100):
        upper = distance / spread + spread / 2
        error = forward * normal_values(upper) - strike * normal_values(upper - spread) - price
        if (np.abs(error) <= 1e-13 * forward).all():
            break
        low, high = np.where(error < 0, spread, low), np.where(error > 0, spread, high)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            step = spread - error / (forward * np.exp(-upper * upper / 2) / np.sqrt(2 * np.pi))
        spread = np.where((step > low) & (step < high), step, (low + high) / 2)
    return spread


def implied_volatility(spark: SparkSession, src: str) -> DataFrame:
    """The volatility at which the Black-Scholes value of each quote equals its observed price.

    Null where no volatility does: the price of a call lies between its value without any risk and the spot.
    """
    quotes = read_source(spark, src, "option_quotes").select("quote_id", "s", "k", "r", "t", "observed_price").withColumn(
        "strike", F.col("k") * F.exp(-F.col("r") * F.col("t")))
    solvable = (F.col("s") > 0) & (F.col("k") > 0) & (F.col("t") > 0) & (F.col("observed_price") < F.col("s")) & (
        F.col("observed_price") > F.greatest(F.col("s") - F.col("strike"), F.lit(0.0)))

    @F.pandas_udf("double")
    def solve(price: pd.Series, spot: pd.Series, strike: pd.Series, years: pd.Series, ok: pd.Series) -> pd.Series:
        found, ok = np.full(len(price), np.nan), ok.fillna(False).to_numpy(bool)
        found[ok] = implied_spreads(*(x.to_numpy(float)[ok] for x in (price, spot, strike))) / np.sqrt(years.to_numpy(float)[ok])
        return pd.Series(found)

    value = solve("observed_price", "s", "strike", "t", solvable)
    return quotes.select("quote_id", F.nanvl(value, F.lit(None).cast("double")).alias("implied_vol"))


def split_flag(key: str = "quote_id", seed: int = SPLIT_SEED) -> Column:
    """True for about 1% of keys, chosen by a seeded hash of the key alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10000)) < TEST_SHARE_BASIS_POINTS


def _quotes(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "option_quotes")


def black_scholes_valuation(spark: SparkSession, src: str) -> DataFrame:
    """Black-Scholes value of every quoted call."""
    return with_call_value(_quotes(spark, src), "black_scholes").select("quote_id", "black_scholes")


def option_train_test_split(spark: SparkSession, src: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded split with about one percent of quotes held out."""
    return _quotes(spark, src).select("quote_id", split_flag(seed=seed).alias("is_test"))


def _split(spark, src, seed=SPLIT_SEED):
    q = _quotes(spark, src).withColumn("is_test", split_flag(seed=seed))
    return q.where(~F.col("is_test")), q.where(F.col("is_test"))


def random_forest_predictions(train: DataFrame, test: DataFrame, seed: int = 0) -> DataFrame:
    n_train = train.count()
    min_leaf = max(1, min(FOREST_MIN_LEAF, math.ceil(FOREST_MIN_LEAF_SHARE * n_train)))
    return forest_predictions(train, test.select("quote_id", *INPUTS), INPUTS, "observed_price", FOREST_TREES, min_leaf,
                              seed=seed).select("quote_id", "prediction")


def option_random_forest(spark: SparkSession, src: str) -> DataFrame:
    """Random-forest price predictions for the test quotes."""
    train, test = _split(spark, src)
    return random_forest_predictions(train, test)


def _standardized(train: DataFrame, test: DataFrame):
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in INPUTS],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in INPUTS]).first()

    def z(df):
        return df.select("quote_id", *[
            F.try_divide(F.col(c) - F.lit(stats[f"m_{c}"]), F.lit(stats[f"s_{c}"])).alias(c)
            for c in INPUTS], F.col("observed_price").alias("y"))
    return z(train), z(test)


def network_predictions(train: DataFrame, test: DataFrame, kind: str, seed: int = 0):
    ztrain, ztest = _standardized(train, test)
    if kind == "shallow":
        net = Network([len(INPUTS), 10, 1], "relu")
        theta = train_adam_averaged(net, ztrain, INPUTS, seed=seed)
    else:
        net = Network([len(INPUTS), 10, 10, 10, 1], "logistic")
        theta = train_lbfgs(net, ztrain, INPUTS, train.count(), seed=seed)
    return predict_frame(net, theta, ztest, INPUTS, "quote_id")


def option_shallow_network(spark: SparkSession, src: str) -> DataFrame:
    """One hidden layer of 10 ReLU units trained with averaged Adam."""
    return network_predictions(*_split(spark, src), "shallow")


def option_deep_network(spark: SparkSession, src: str) -> DataFrame:
    """Three logistic layers of 10 units trained with full-batch L-BFGS."""
    return network_predictions(*_split(spark, src), "deep")


def monomials(n_inputs: int, degree: int) -> list[tuple[int, ...]]:
    """Index tuples of all monomials up to ``degree`` (constant first)."""
    return [c for d in range(degree + 1)
            for c in itertools.combinations_with_replacement(range(n_inputs), d)]


def polynomial_lasso_predictions(train: DataFrame, test: DataFrame,
                                 degree: int = POLY_DEGREE, alpha: float = POLY_ALPHA):
    terms = monomials(len(INPUTS), degree)
    p, place = len(terms), {t: j for j, t in enumerate(terms)}

    def raw(pdf):
        X = pdf[INPUTS].to_numpy(dtype=float)
        M = np.ones((len(pdf), p + 1))
        for j, t in enumerate(terms[1:], 1):
            np.multiply(M[:, place[t[:-1]]], X[:, t[-1]], out=M[:, j])
        M[:, p] = pdf["observed_price"].to_numpy(dtype=float) if "observed_price" in pdf else 0.0
        return M

    mean, scale, ybar, G, c, _ = standardized_moments(train.select(*INPUTS, "observed_price"), raw, p)
    b = elastic_net(G, c, alpha, 0.0)

    def predict(batches):
        for pdf in batches:
            yield pd.DataFrame({"quote_id": pdf["quote_id"],
                                "prediction": ybar + (raw(pdf)[:, :p] - mean) / scale @ b})
    return test.select("quote_id", *INPUTS).mapInPandas(predict,
                                                        "quote_id long, prediction double")


def option_polynomial_lasso(spark: SparkSession, src: str) -> DataFrame:
    """Lasso on all 252 monomials of the inputs up to degree five."""
    return polynomial_lasso_predictions(*_split(spark, src))


def option_prediction_errors(spark: SparkSession, src: str) -> DataFrame:
    """Moneyness and absolute pricing error of each model on each test quote.

    The models are trained side by side, so that the short jobs of one fill the cores that others leave idle.
    """
    train, test = _split(spark, src)
    models = {
        "random_forest": lambda: random_forest_predictions(train, test),
        "shallow_network": lambda: network_predictions(train, test, "shallow"),
        "deep_network": lambda: network_predictions(train, test, "deep"),
        "polynomial_lasso": lambda: polynomial_lasso_predictions(train, test),
    }

    def predicted(name: str) -> DataFrame:
        return stage(models[name]().withColumn("model", F.lit(name)), "option_predictions")

    with ThreadPoolExecutor(len(models)) as pool:
        preds = functools.reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(predicted), models))
    base = with_call_value(test, "bs").select("quote_id", (F.col("s") - F.col("k")).alias("moneyness"), "bs")
    return preds.join(base, "quote_id").select(
        "quote_id", "model", "moneyness", F.abs(F.col("prediction") - F.col("bs")).alias("abs_error"))
