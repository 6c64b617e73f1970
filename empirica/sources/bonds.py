"""Corporate bond universe screen and the restartable trade extract."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from empirica.sources.tables import (delete_folders, finished_folders, publish_version, store_path, table_versions,
                                     write_folder)

# Plain senior US corporate bonds: the screen's value lists.
ALLOWED_BOND_TYPES = ("CDEB", "CMTN", "CMTZ", "CZ", "USBN")
ALLOWED_COUPON_TYPES = ("F", "Z")
ALLOWED_INTEREST_FREQUENCIES = (0, 1, 2, 4, 12)
MUST_BE_NO = ("foreign_currency", "coupon_change_indicator", "rule_144a", "defaulted",
              "convertible", "perpetual")
NO_OR_MISSING = ("slob", "asset_backed", "defeased", "yankee", "canadian", "private_placement",
                 "putable", "unit_deal", "exchangeable", "preferred_security")
MUST_BE_MISSING = ("security_pledge", "defeased_date", "pay_in_kind_exp_date", "fix_frequency",
                   "filing_date", "settlement", "exchange")
ISSUER_COUNTRY = "USA"


def bond_screen() -> Column:
    """All 28 conditions of the plain-bond screen, compared exactly."""
    conds = [F.col("security_level") == "SEN"]
    conds += [F.col(c) == "N" for c in MUST_BE_NO]
    conds += [F.col(c).isNull() | (F.col(c) == "N") for c in NO_OR_MISSING]
    conds += [F.col(c).isNull() for c in MUST_BE_MISSING]
    conds.append(F.col("pay_in_kind").isNull() | (F.col("pay_in_kind") != "Y"))
    conds.append(F.col("bond_type").isin(*ALLOWED_BOND_TYPES))
    conds.append(F.col("coupon_type").isin(*ALLOWED_COUPON_TYPES))
    conds.append(F.col("interest_frequency").isin(*ALLOWED_INTEREST_FREQUENCIES))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


UNIVERSE_COLUMNS = ["complete_cusip", "issue_id", "issuer_id", "maturity", "offering_date",
                    "dated_date", "last_interest_date", "interest_frequency", "coupon",
                    "offering_amt"]


def screen_universe(issues: DataFrame, issuers: DataFrame) -> DataFrame:
    """Screened issues of US issuers with their industry code; repeated rows count once."""
    passed = issues.where(bond_screen()).select(*UNIVERSE_COLUMNS).distinct()
    us = issuers.where(F.col("country_domicile") == ISSUER_COUNTRY).select("issuer_id",
                                                                             "sic_code").distinct()
    return passed.join(us, "issuer_id").select(*UNIVERSE_COLUMNS, "sic_code")


def universe_trades(trades: DataFrame, universe: DataFrame, start: str, end: str) -> DataFrame:
    """Trades of universe bonds executed in [start, end], repeats kept."""
    window = trades.where(F.col("cusip_id").isNotNull() & F.col("trd_exctn_dt").between(
        F.lit(start).cast("date"), F.lit(end).cast("date")))
    keys = universe.select(F.col("complete_cusip").alias("cusip_id")).distinct()
    return window.join(keys, "cusip_id", "left_semi")


def standing_trades(reports: DataFrame) -> DataFrame:
    """New trades and corrections that no correction, cancellation or reversal names.

    Copies of a message count once.  A replaced message does not come back
    when its correction is itself voided.
    """
    messages = reports.dropDuplicates(["msg_id"])
    void = reports.where(F.col("trc_st").isin("C", "X", "Y") & F.col("orig_msg_id").isNotNull()).select(
        F.col("orig_msg_id").alias("msg_id")).distinct()
    return messages.where(F.col("trc_st").isin("T", "C")).join(void, "msg_id", "left_anti")


def extract_in_batches(trades: DataFrame, universe: DataFrame, name: str, start: str, end: str,
                       batch_size: int = 1000, batches_per_job: int | None = None, max_jobs: int | None = None,
                       store: str | None = None) -> dict:
    """Store the universe trades as table ``name`` in batches of bonds.

    Bonds are assigned to ``ceil(n / batch_size)`` batches by a hash of the
    cusip.  One pass over the trades picks those of the universe and splits them
    by batch.  Groups of batches are then stored one after the other, each sorted
    by bond and day, and become the table's current version together.  By default
    there are at most ten groups.

    * Readers see the earlier version until the last batch is stored, and then
      only the new rows, even if there are none.
    * After a stop, the next call goes on with what is not stored yet, if the files
      of ``trades`` and the bonds of ``universe`` are unchanged; otherwise it starts
      afresh.  ``trades`` must therefore be read from files.
    * Each attempt writes to a folder of its own, and only finished folders
      count, so no row is stored twice.

    ``max_jobs`` limits how many groups this call stores (for incremental loads).
    Returns a small status dict.
    """
    spark = trades.sparkSession
    keys = universe.select(F.col("complete_cusip").alias("cusip_id")).distinct()
    n_bonds, bonds = keys.agg(F.count("*"), F.bit_xor(F.xxhash64("cusip_id"))).first()
    file = [F.col(f"_metadata.file_{x}").cast("string") for x in ("path", "size", "modification_time")]
    files = trades.select(F.xxhash64(*file).alias("file")).distinct().agg(F.count("*"), F.bit_xor("file")).first()
    n_batches = max(1, -(-n_bonds // batch_size))
    per_job = batches_per_job or -(-n_batches // 10)
    signature = hashlib.sha256(json.dumps(
        [start, end, n_batches, per_job, n_bonds, bonds, *files, *table_versions(spark, name, store)[-1:]]).encode()).hexdigest()[:16]
    work = f"{store_path(spark, name, store)}/{signature}"

    split = finished_folders(spark, f"{work}/split")
    if not split:
        batch = F.pmod(F.xxhash64("cusip_id"), F.lit(n_batches)).cast("int")
        write_folder(universe_trades(trades, universe, start, end).withColumn("batch", batch),
                     f"{work}/split/{uuid.uuid4().hex}", ["batch"])
        split = finished_folders(spark, f"{work}/split")
    selected = spark.read.schema(StructType([*trades.schema.fields, StructField("batch", IntegerType())])).parquet(
        f"{work}/split/{split[0]}")

    groups = range(0, n_batches, per_job)
    done = {first: found[0] for first in groups if (found := finished_folders(spark, f"{work}/from-{first}"))}
    jobs = 0
    for first in groups:
        if first in done or (max_jobs is not None and jobs >= max_jobs):
            continue
        part = selected.where(F.col("batch").between(first, first + per_job - 1)).drop("batch")
        done[first] = uuid.uuid4().hex
        write_folder(part.repartitionByRange("cusip_id", "trd_exctn_dt").sortWithinPartitions("cusip_id", "trd_exctn_dt"),
                     f"{work}/from-{first}/{done[first]}")
        jobs += 1
    if len(done) == len(groups):
        publish_version(spark, name, [f"{signature}/from-{first}/{done[first]}" for first in groups], store)
        delete_folders(spark, [f"{work}/split/{split[0]}"])
    return {"batches": n_batches, "finished": sum(min(per_job, n_batches - first) for first in done), "jobs": jobs,
            "signature": signature}
