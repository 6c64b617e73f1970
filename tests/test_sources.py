"""Text and database readers: typed columns, separators, bad cells."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from empirica.sources.landed import jdbc_options, read_csv
from empirica.sources.schemas import FACTOR_FILE_MONTHLY, MACRO_FILE
from empirica.sources.tables import read_source


def test_factor_file_round_trips_through_csv(spark, sf001):
    parquet = read_source(spark, sf001, "factor_file_monthly")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/factors_csv"
    parquet.write.option("header", True).csv(out)
    back = read_csv(spark, out, FACTOR_FILE_MONTHLY)
    assert back.schema == FACTOR_FILE_MONTHLY
    assert back.count() == parquet.count()
    assert back.exceptAll(parquet).count() == 0
    assert parquet.exceptAll(back).count() == 0


def test_thousands_separators_quotes_and_bad_cells(spark):
    # A made-up macro file: a quoted level with separators, a bad number,
    # an empty cell and a blank level.
    lines = [
        "yyyymm,index,d12,e12,b/m,tbl,aaa,baa,lty,ntis,infl,ltr,svar",
        '192701,"1,234.50",0.69,1.2,0.44,0.03,0.05,0.06,0.03,0.05,0.0,0.01,0.0005',
        "192702,13.4,n/a,,0.43,0.03,0.05,0.06,0.03,0.05,0.0,0.01,0.0006",
        "192703, ,0.7,1.3,0.42,0.03,0.05,0.06,0.03,0.05,0.0,0.01,0.0007",
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "macro.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_csv(spark, folder, MACRO_FILE)
    rows = {r["yyyymm"]: r for r in df.collect()}
    assert set(rows) == {192701, 192702, 192703}
    # The level column is declared as text: it keeps the separators, and a
    # blank cell is null.
    assert rows[192701]["index_level"] == "1,234.50"
    assert rows[192703]["index_level"] is None
    assert rows[192702]["d12"] is None and rows[192702]["e12"] is None
    assert rows[192701]["svar"] == pytest.approx(0.0005)


def test_numbers_and_dates_with_separators(spark):
    from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("amount", DoubleType()),
                         StructField("day", DateType())])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "rows.csv"), "w") as fh:
        fh.write('id,amount,day\n1,"12,500.25",2015-12-12\n2,x,2015-13-40\n3,,\n')
    got = read_csv(spark, folder, schema).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 12500.25, dt.date(2015, 12, 12)),
                                       (2, None, None), (3, None, None)]


def test_csv_filters_reach_the_scan(spark, sf001):
    parquet = read_source(spark, sf001, "factor_file_monthly")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/factors_csv"
    parquet.write.option("header", True).csv(out)
    df = read_csv(spark, out, FACTOR_FILE_MONTHLY).where(F.col("period").startswith("2000"))
    assert df.count() == parquet.where(F.col("period").startswith("2000")).count()


def test_jdbc_options_stripe_the_table():
    opts = jdbc_options("jdbc:postgresql://db/prices", "crsp.msf", partition_column="permno",
                        lower_bound=10000, upper_bound=93436, num_partitions=64,
                        properties={"user": "reader"})
    assert opts["partitionColumn"] == "permno" and opts["numPartitions"] == "64"
    assert opts["lowerBound"] == "10000" and opts["upperBound"] == "93436"
    assert opts["dbtable"] == "crsp.msf" and opts["user"] == "reader"
    plain = jdbc_options("jdbc:postgresql://db/prices", "crsp.msf")
    assert "partitionColumn" not in plain


def test_jdbc_stripes_need_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:postgresql://db/prices", "crsp.msf", partition_column="permno")
