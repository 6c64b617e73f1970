"""Readers for inputs that arrive as delimited text or live in a database.

Factor, industry and macro files are published as CSV with a header, and
numbers may carry thousands separators ("1,234.56").  Stock, accounting and
bond tables come from a database.  Both readers return DataFrames typed by
the declared schemas of ``empirica.sources.schemas``, so the jobs see the
same columns whether a source was landed as Parquet, CSV or read over JDBC.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, NumericType, StringType, StructField, StructType,
                               TimestampType)


def _typed(raw: Column, field: StructField, thousands: str | None, date_format: str) -> Column:
    """Text to the declared type; text that does not parse becomes null."""
    text = F.trim(raw)
    if isinstance(field.dataType, NumericType):
        if thousands:
            text = F.regexp_replace(text, re.escape(thousands), "")
        return text.try_cast(field.dataType)
    if isinstance(field.dataType, DateType):
        return F.try_to_date(text, date_format)
    if isinstance(field.dataType, TimestampType):
        return F.try_to_timestamp(text)
    if isinstance(field.dataType, StringType):
        return F.when(text != "", text)
    return text.try_cast(field.dataType)


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = True,
             thousands: str | None = ",", date_format: str = "yyyy-MM-dd",
             sep: str = ",") -> DataFrame:
    """Read delimited files whose columns are in the order of ``schema``.

    Every field is read as text and then cast with ``try_cast``, so one badly
    written value gives a null in that cell instead of failing the whole
    read, and numbers may carry ``thousands`` separators.  The scan splits
    files like any Spark text source, so large landed files are read in
    parallel; the casts are column expressions inside whole-stage code.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text_schema).option("header", header).option("sep", sep) \
        .option("quote", '"').option("mode", "PERMISSIVE").csv(path)
    return raw.select(*[_typed(F.col(f.name), f, thousands, date_format).alias(f.name)
                        for f in schema.fields])


def jdbc_options(url: str, table: str, partition_column: str | None = None,
                 lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                 fetch_size: int = 10000, properties: dict | None = None) -> dict[str, str]:
    """Options of a parallel JDBC scan.

    With ``partition_column`` the table is read as ``num_partitions``
    stripes of that column between the bounds (rows outside the bounds
    land in the first or last stripe, none are lost), one query per task.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs both bounds and a partition count")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(int(num_partitions))})
    for key, value in (properties or {}).items():
        opts[key] = str(value)
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              where: Column | str | None = None, **options) -> DataFrame:
    """Read a database table, projecting and filtering at the source.

    ``columns`` and ``where`` are applied to the DataFrame; Spark's JDBC
    source pushes the projection and the supported predicates into the
    query each task sends, so the database returns only those rows and
    columns.  ``options`` are those of ``jdbc_options``.
    """
    reader = spark.read.format("jdbc")
    for key, value in jdbc_options(url, table, **options).items():
        reader = reader.option(key, value)
    df = reader.load()
    if columns:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df
