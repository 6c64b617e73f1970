"""Points inside intervals, compared with all pairs."""

from __future__ import annotations

import datetime as dt
import random

from empirica.operators.intervals import count_covering, join_covering


def test_dates_in_spans_equal_all_pairs(spark):
    rng, day = random.Random(8), lambda i: dt.date(1960, 1, 1) + dt.timedelta(days=i)
    spans = [(i, rng.choice("ab"), day(start := rng.randint(0, 9000)), day(start + rng.choice([-3, 0, 1, 40, 7000])))
             for i in range(300)] + [(900, "a", None, day(3)), (901, "a", day(3), None), (902, None, day(0), day(9000))]
    points = [(rng.choice("abc"), day(rng.randint(-10, 16000)), "x") for _ in range(200)]
    points += [("a", spans[0][2], "start"), ("a", spans[0][3], "end"), ("a", None, "null"), points[0]]
    left = spark.createDataFrame(points, "kind string, date date, tag string").repartition(3)
    right = spark.createDataFrame(spans, "id int, kind string, first date, last date").repartition(4)

    def holds(span, date):
        return None not in (span[2], span[3], date) and span[2] <= date <= span[3]

    pairs = sorted((tag, str(date), kind, s[0]) for kind, date, tag in points for s in spans if s[1] == kind and holds(s, date))
    found = join_covering(left, right, "date", "first", "last", on=["kind"]).collect()
    assert sorted((row.tag, str(row.date), row.kind, row.id) for row in found) == pairs and len(pairs) > 1000

    counted = count_covering(left, right, "date", "first", "last", by=["kind"]).collect()
    want = sorted((kind, str(date), sum(s[1] == kind and holds(s, date) for s in spans)) for kind, date, _ in points)
    assert sorted((row.kind, str(row.date), row.covering) for row in counted) == want
    pooled = count_covering(left.select("date"), right, "date", "first", "last").collect()
    assert sorted((str(row.date), row.covering) for row in pooled) == sorted(
        (str(date), sum(holds(s, date) for s in spans)) for _, date, _ in points)


def test_whole_numbers_and_empty_tables(spark):
    spans = spark.createDataFrame([(-5, 5), (2, 2), (-(10 ** 12), 10 ** 12)], "low long, high long")
    points = spark.createDataFrame([(-5,), (2,), (6,), (None,)], "n long")
    assert sorted((r.n, r.low) for r in join_covering(points, spans, "n", "low", "high").collect()) == [
        (-5, -(10 ** 12)), (-5, -5), (2, -(10 ** 12)), (2, -5), (2, 2), (6, -(10 ** 12))]
    assert {r.n: r.covering for r in count_covering(points, spans, "n", "low", "high").collect()} == {-5: 2, 2: 3, 6: 1, None: 0}
    assert join_covering(points, spans.where("false"), "n", "low", "high").count() == 0
    assert {r.covering for r in count_covering(points, spans.where("false"), "n", "low", "high").collect()} == {0}
