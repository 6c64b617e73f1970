"""Networks trained with curvature, so that few passes over the rows are enough."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from empirica.operators.neural import Network, _blocks, _kept_blocks, train_lbfgs


def test_a_deep_network_learns_in_few_steps(spark):
    X = np.random.default_rng(0).uniform(-2, 2, (1000, 2))
    y = 10 * X[:, 0] * X[:, 1]
    rows = spark.createDataFrame([(*map(float, x), float(v)) for x, v in zip(X, y)], "a double, b double, y double").repartition(2)
    net = Network([2, 6, 6, 1], "logistic")
    theta = train_lbfgs(net, rows, ["a", "b"], 1000, max_iter=40)
    assert np.sqrt(((net.predict(theta, X) - y) ** 2).mean()) < 0.2 * y.std()


def test_curvature_is_the_product_of_gradients():
    net, X = Network([2, 3, 2, 1], "logistic"), np.random.default_rng(0).normal(size=(5, 2))
    theta = net.init(3)
    steps = np.eye(net.n_params) * 1e-6
    gradients = np.array([(net.predict(theta + d, X) - net.predict(theta - d, X)) / 2e-6 for d in steps])
    assert net.curvature_sums(theta, X) == pytest.approx(gradients @ gradients.T, abs=1e-7)


def test_all_cores_share_the_rows_of_one_file(spark):
    rows = spark.range(0, 40_000, 1, 1).selectExpr("id / 7 a", "-id b", "id * 3D y")

    def counted(batches):
        found = list(_blocks(batches, 2))
        assert all((x[:, 1] * -3 == y).all() for x, y in found)
        yield pd.DataFrame({"n": [sum(len(y) for _, y in found)]})
    blocks = _kept_blocks(rows, ["a", "b"])
    assert [row.n for row in blocks.mapInPandas(counted, "n long").collect()] == [10_000] * 4
    blocks.unpersist()


def test_single_precision_gives_the_same_gradient():
    net, rng = Network([3, 4, 4, 1], "logistic"), np.random.default_rng(0)
    X, y, theta = rng.normal(size=(500, 3)), rng.normal(size=500), net.init(1)
    loss, gradient = net.loss_grad_sums(theta, X, y)
    steps = np.eye(net.n_params) * 1e-6
    slopes = [(((net.predict(theta + d, X) - y) ** 2).sum() - ((net.predict(theta - d, X) - y) ** 2).sum()) / 4e-6 for d in steps]
    assert gradient == pytest.approx(slopes, abs=1e-4)
    single = net.loss_grad_sums(theta, X.astype(np.float32), y)
    assert single[0] == pytest.approx(loss, rel=1e-5) and single[1] == pytest.approx(gradient, abs=1e-3)
