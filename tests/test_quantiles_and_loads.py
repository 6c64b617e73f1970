"""Distributed quantiles, past-return portfolios and restartable trade loads."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from empirica.operators.quantiles import bracketed, counted_quantiles, exact_quantiles, value_counts
from empirica.operators.stats import describe
from empirica.plans import beta_portfolios, bonds
from empirica.session import checkpoint_root
from empirica.sources import tables
from empirica.sources.bonds import extract_in_batches, screen_universe, universe_trades


def test_quantiles_equal_percentile(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 1.5, rng.gauss(0, 1), float(rng.randint(0, 5))]))
            for _ in range(3000)] + [("one", 7.0), ("none", None)]
    df, probs = spark.createDataFrame(rows, "g string, v double").repartition(7), [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    found = {r["g"]: r["quantiles"] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    want = df.groupBy("g").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("q")).where("q is not null").collect()
    assert set(found) == {r["g"] for r in want}
    for row in want:
        assert found[row["g"]] == pytest.approx(row["q"], abs=1e-12)


def test_summary_of_measures(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (2.0, None), (5.0, None)], "x double, y double")
    found = {r["measure"]: r for r in describe(df, ["x", "y"]).collect()}
    assert (found["x"]["n"], found["x"]["mean"], found["x"]["p50"], found["x"]["max"]) == (4, 2.5, 2.0, 5.0)
    assert found["x"]["sd"] == pytest.approx(3 ** 0.5) and found["y"]["n"] == 0 and found["y"]["sd"] is None


def test_momentum_skips_the_latest_month_and_never_bridges_gaps(spark):
    month = lambda i: dt.date(2000 + i // 12, i % 12 + 1, 1)
    rows = [(1, month(i), 0.01 * i, 10.0) for i in range(15)] + [(2, month(i), 0.1, 10.0) for i in range(15) if i != 5]
    found = beta_portfolios.momentum_panel(spark.createDataFrame(
        rows, "permno long, month date, ret_excess double, mktcap_lag double")).collect()
    assert {(r["permno"], r["month"]) for r in found} == {(1, month(i)) for i in (12, 13, 14)}
    want = 1.0
    for i in range(11):
        want *= 1 + 0.01 * i
    assert min(found, key=lambda r: r["month"])["momentum"] == pytest.approx(want - 1)


def trades(spark, sf001, tmp_path, parts: int):
    folder = f"{tmp_path}/source"
    for name in ("bond_issues", "bond_issuers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf001}/bond_trades.parquet").repartition(parts).write.mode("overwrite").parquet(
        f"{folder}/bond_trades.parquet")
    return folder


def test_stream_reads_a_file_and_a_folder(spark, sf001, tmp_path):
    want = bonds._trades(spark, sf001).count()
    assert want > 0
    assert bonds.bond_trades_stream(spark, sf001).count() == want
    assert bonds.bond_trades_stream(spark, trades(spark, sf001, tmp_path, 3)).count() == want


def test_extract_resumes_without_loss(spark, sf001, tmp_path):
    folder, out = trades(spark, sf001, tmp_path, 2), {"name": "extract", "store": f"{tmp_path}/tables"}
    universe, span = bonds._universe(spark, folder), (bonds.TRADE_START, bonds.TRADE_END)
    read = lambda: spark.read.parquet(f"{folder}/bond_trades.parquet")
    stored = lambda: tables.read_table(spark, **out)
    wanted = lambda: universe_trades(read(), universe, *span)
    load = lambda **limits: extract_in_batches(read(), universe, start=span[0], end=span[1], batch_size=20, **limits, **out)
    part = load(max_jobs=1)
    assert 0 < part["finished"] < part["batches"] and not tables.table_versions(spark, **out)
    rest = load()
    assert rest["jobs"] < 10 and rest["finished"] == rest["batches"] and rest["signature"] == part["signature"]
    assert stored().columns == read().columns
    assert stored().exceptAll(wanted()).isEmpty() and wanted().exceptAll(stored()).isEmpty()
    first = stored()
    load(max_jobs=1)
    spark.createDataFrame(wanted().limit(50).collect(), read().schema).write.mode("append").parquet(
        f"{folder}/bond_trades.parquet")
    load()
    assert stored().count() == wanted().count() > first.count()
    extract_in_batches(read(), universe.where("false"), start=span[0], end=span[1], **out)
    assert stored().count() == 0 < first.count()


def test_tables_keep_their_versions(spark, tmp_path):
    at = {"name": "numbers", "store": str(tmp_path)}
    with pytest.raises(ValueError, match="numbers"):
        tables.read_table(spark, **at)
    first = tables.write_table(spark.range(3), **at)
    second = tables.write_table(spark.range(7).withColumn("k", F.col("id") % 2), partition_by=["k"], **at)
    assert (first.count(), second.count(), tables.read_table(spark, **at).count()) == (3, 7, 7)
    assert tables.read_table(spark, version=1, **at).count() == 3
    # A write that stops before its end is no version.
    with pytest.raises(Exception):
        tables.write_table(spark.range(9).select(F.raise_error(F.lit("stop")).alias("id")), **at)
    assert tables.table_versions(spark, **at) == [1, 2] and tables.read_table(spark, **at).count() == 7
    assert tables.delete_old_versions(spark, **at) == 1 and tables.read_table(spark, **at).count() == 7
    foreign = spark.range(2)
    foreign.write.parquet(f"{tmp_path}/numbers/foreign")
    assert tables.delete_folders(spark, [f"{tmp_path}/numbers/foreign"]) == 0


def test_stages_are_deleted_on_demand(spark):
    kept = tables.stage(spark.range(4), "four")
    assert kept.count() == 4 and tables.delete_stages(spark) > 0
    assert not any(path.startswith(f"{checkpoint_root(spark)}/stages/") for path in tables._WRITTEN)


def test_repeated_issues_are_one_bond(spark, sf001):
    issues, issuers = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("bond_issues", "bond_issuers"))
    want = screen_universe(issues, issuers).count()
    assert screen_universe(issues.union(issues), issuers.union(issuers)).count() == want > 0


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda name, default=None: default)

        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(lambda: Session.conf)
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="share"):
        checkpoint_root(Session)


def test_brackets_keep_quantiles_exact_and_few_values(spark):
    rng = np.random.default_rng(4)
    groups = {"normal": rng.normal(size=9000), "ties": rng.integers(0, 5, 6000).astype(float),
              "heavy": np.r_[np.zeros(4000), rng.standard_cauchy(3000)], None: rng.normal(size=5000), "small": rng.normal(size=50)}
    rows = [(name, float(x)) for name, values in groups.items() for x in values] + [("normal", None), ("empty", None)]
    df = spark.createDataFrame(rows, "name string, value double").repartition(7)
    probs = [0.0, 0.01, 0.3, 0.5, 0.999, 1.0]
    # Brackets of a hundredth, so that these small groups have some.
    near = bracketed(df, ["name"], "value", probs, parts=100)
    found = {r["name"]: r["q"] for r in counted_quantiles(value_counts(near, ["name"], "value"), ["name"], "value", probs, "q").collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        assert found[name] == pytest.approx(np.quantile(values, probs), rel=1e-12, abs=1e-15), name
    assert near.count() == len(rows)
    assert near.where("name = 'normal'").distinct().count() < 0.2 * 9000
    assert near.where("name = 'small'").distinct().count() == 50
