"""Forests grown partly across the cluster and partly inside tasks."""

from __future__ import annotations

import numpy as np
import pytest

from empirica.operators.forest import forest_predictions


def test_trees_do_not_depend_on_where_they_grow(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(a), float(b), float(3 * a + (b > 4) * 20)) for i, (a, b) in enumerate(rng.integers(0, 10, (2000, 2)))]
    quotes = spark.createDataFrame(rows, "id long, a double, b double, y double")
    train, test = quotes.where("id >= 100"), quotes.where("id < 100")

    def predicted(known, task_rows, min_leaf=20):
        found = forest_predictions(known, test.unionAll(test), ["a", "b"], "y", 4, min_leaf, task_rows=task_rows)
        return sorted((r.id, r.prediction) for r in found.collect())

    alone, spread = predicted(train, 10_000), predicted(train.repartition(5), 150)
    assert len(alone) == 200 and spread == [(i, pytest.approx(value, abs=1e-9)) for i, value in alone]
    assert all(abs(value - rows[i][3]) < 3 for i, value in alone)
    # No split leaves 1,500 of about 1,900 rows on both sides, so each tree is the mean of its sample.
    means = {round(value, 9) for _, value in predicted(train, 150, 1500)}
    assert len(means) == 1 and means.pop() == pytest.approx(np.mean([r[3] for r in rows[100:]]), abs=1)
