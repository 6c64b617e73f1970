"""Universe trades loaded incrementally from landed trade files.

Trade reports keep arriving as new Parquet files.  The stream reads the
landing folder with a file source, applies the same window filter and
universe semi join as the batch extract (stream-static, with the key list
broadcast only under a measured limit), and writes Parquet through the file
sink.  The checkpoint records which files were read and the sink's commit
log records which output files belong to the table, so a restarted or
repeated run never loses or doubles a trade: files already processed are
skipped, and a batch cut off by a failure is redone as a whole.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from empirica.session import checkpoint_root
from empirica.sources.bonds import universe_trades
from empirica.sources.schemas import BOND_TRADES


def stream_universe_trades(spark: SparkSession, landing_dir: str, universe: DataFrame,
                           out_path: str, checkpoint: str, start: str, end: str,
                           file_pattern: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> int:
    """Process every trade file not yet seen under ``landing_dir``, then stop.

    Returns the number of micro-batches run (0 when nothing was new).
    """
    reader = spark.readStream.schema(BOND_TRADES).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trades = reader.parquet(landing_dir)
    selected = universe_trades(trades, universe, start, end)
    query = selected.writeStream.format("parquet") \
        .option("path", out_path).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def read_stream_output(spark: SparkSession, out_path: str) -> DataFrame:
    """The committed rows of a file-sink table (its commit log decides)."""
    return spark.read.schema(BOND_TRADES).parquet(out_path)


def stream_locations(spark: SparkSession, name: str, *parts: str) -> tuple[str, str]:
    """Output and checkpoint folders of a stream, keyed by its inputs.

    Streams over different landing folders or windows never share state.
    """
    key = hashlib.sha256("|".join(parts).encode()).hexdigest()[:16]
    root = checkpoint_root(spark)
    return f"{root}/tables/{name}/{key}", f"{root}/streams/{name}/{key}"
