"""Reading source tables and storing job results.

A *source folder* holds one Parquet table per raw input (``<name>.parquet``).
Stored results live under the cluster's shared checkpoint folder, one folder
per table, so later jobs read them back instead of recomputing and every
stored table cuts the lineage of the plan that produced it.

A stored table keeps its versions.  Every write goes to a folder of its own, and
a numbered entry in ``_versions`` then names it; the highest number is current.
Whoever still reads an earlier version is not disturbed, and a write that stops
half-way is never seen.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from empirica.session import checkpoint_root, ship_package
from empirica.sources.schemas import SOURCES


# Folders that this process wrote; it deletes no others.
_WRITTEN: set[str] = set()


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str,
                columns: list[str] | None = None) -> DataFrame:
    """Scan a raw table with its declared schema, optionally projected.

    Projection happens right at the scan, so Parquet reads only the listed
    columns; filters applied later are pushed into the scan by Catalyst.
    """
    ship_package(spark)
    schema: StructType | None = SOURCES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(source_path(source_dir, name))
    return df.select(*columns) if columns else df


def store_path(spark: SparkSession, name: str, store: str | None = None) -> str:
    base = store.rstrip("/") if store else checkpoint_root(spark) + "/tables"
    return f"{base}/{name}"


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own form."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, sorted; none if there is no such folder."""
    system, where = _located(spark, folder)
    return sorted(x.getPath().getName() for x in system.listStatus(where)) if system.exists(where) else []


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders in ``folder`` whose write was committed."""
    return [name for name in children(spark, folder) if "_SUCCESS" in children(spark, f"{folder}/{name}")]


def write_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new Parquet folder, which this process may delete again."""
    _WRITTEN.add(path)
    df.write.parquet(path, partitionBy=partition_by)
    return path


def delete_folders(spark: SparkSession, paths: list[str]) -> int:
    """Delete those of ``paths`` that this process wrote; returns how many."""
    own = [path for path in paths if path in _WRITTEN]
    for path in own:
        system, where = _located(spark, path)
        system.delete(where, True)
        _WRITTEN.discard(path)
    return len(own)


def table_versions(spark: SparkSession, name: str, store: str | None = None) -> list[int]:
    """Numbers of the versions of a stored table, the current one last."""
    return [int(x) for x in children(spark, store_path(spark, name, store) + "/_versions") if x.isdigit()]


def version_folders(spark: SparkSession, name: str, version: int, store: str | None = None) -> list[str]:
    """Paths of the folders that make up a version."""
    root = store_path(spark, name, store)
    system, where = _located(spark, f"{root}/_versions/{version:08d}")
    stream = system.open(where)
    try:
        listed = bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()
    return [f"{root}/{folder}" for folder in listed.split("\n")]


def publish_version(spark: SparkSession, name: str, folders: list[str], store: str | None = None) -> int:
    """Make written folders of a table its current version.

    An entry is only ever created, so of two writers that finish together each gets a number of its own.
    """
    root = store_path(spark, name, store)
    while True:
        version = max(table_versions(spark, name, store), default=0) + 1
        system, where = _located(spark, f"{root}/_versions/{version:08d}")
        try:
            stream = system.create(where, False)
        except Py4JJavaError:
            if not system.exists(where):
                raise
            continue
        stream.write(bytearray("\n".join(folders).encode()))
        stream.close()
        return version


def write_table(df: DataFrame, name: str, store: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new current version of a table and return the stored copy.

    The returned DataFrame reads the files back, so downstream work starts
    from storage rather than re-running the plan.  It goes on reading this
    version when the table is written again.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    path = write_folder(df, f"{store_path(spark, name, store)}/{folder}", partition_by)
    publish_version(spark, name, [folder], store)
    return spark.read.parquet(path) if partition_by else spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, name: str, version: int | None = None, store: str | None = None) -> DataFrame:
    """A stored table, as it is now or as an earlier version left it."""
    known = table_versions(spark, name, store)
    if not known or version not in (None, *known):
        raise ValueError(f"no stored table {name}" + ("" if version is None else f" with version {version}"))
    return spark.read.parquet(*version_folders(spark, name, version or known[-1], store))


def delete_old_versions(spark: SparkSession, name: str, keep: int = 1, store: str | None = None) -> int:
    """Delete the folders of all but the last ``keep`` versions, as far as this process wrote them.

    Returns the number of deleted folders.  The entries stay, so numbers are never used twice.
    """
    old = table_versions(spark, name, store)[:-keep or None]
    kept = {x for v in table_versions(spark, name, store)[-keep:] for x in version_folders(spark, name, v, store)}
    return delete_folders(spark, [x for v in old for x in version_folders(spark, name, v, store) if x not in kept])


def stage(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result for plans that read it more than once."""
    path = write_folder(df, f"{checkpoint_root(df.sparkSession)}/stages/{name}/{uuid.uuid4().hex}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_stages(spark: SparkSession) -> int:
    """Delete all intermediate results of this process, once no result that reads them is needed any more."""
    root = checkpoint_root(spark) + "/stages/"
    return delete_folders(spark, [path for path in _WRITTEN if path.startswith(root)])
