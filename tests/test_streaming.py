"""The streaming trade load equals the batch extract and is exactly once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from empirica.plans import bonds
from empirica.sources.bonds import universe_trades
from empirica.sources.tables import read_source
from empirica.streaming.trades import read_stream_output, stream_universe_trades


def _sorted_rows(df):
    return sorted(df.collect(), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_stream_loads_landed_files_once(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    trades = read_source(spark, sf001, "bond_trades")
    universe = bonds._universe(spark, sf001)
    start, end = bonds.TRADE_START, bonds.TRADE_END
    early = trades.where(F.col("trd_rpt_dt") < F.lit("2015-06-01").cast("date"))
    late = trades.where(~(F.col("trd_rpt_dt") < F.lit("2015-06-01").cast("date")))
    early.coalesce(1).write.parquet(os.path.join(landing, "day1"))
    stream_universe_trades(spark, landing + "/*", universe, out, ckpt, start, end)
    first = read_stream_output(spark, out).count()
    assert first == universe_trades(early, universe, start, end).count()

    # A second landing file arrives; the stream picks up only the new one.
    late.coalesce(1).write.parquet(os.path.join(landing, "day2"))
    stream_universe_trades(spark, landing + "/*", universe, out, ckpt, start, end)
    assert stream_universe_trades(spark, landing + "/*", universe, out, ckpt, start, end) == 0
    want = universe_trades(trades, universe, start, end)
    assert _sorted_rows(read_stream_output(spark, out)) == _sorted_rows(want)
