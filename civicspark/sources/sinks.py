"""Writers that never expose a half-written result and never delete what they did not write.

Every write goes to a fresh, run-scoped folder. A table is then pointed at that folder in one
catalog operation, so readers see either the previous complete version or the new complete one. Partitioned tables are
read through a view over their current version, as no single operation moves all partitions of a table.
Earlier versions stay on disk for rollback; removing them is an operator's decision.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicspark.session import unique_suffix

KEEP_VERSIONS = 86_400  # seconds for which the catalog knows an earlier version of a partitioned table


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where tables without an explicit root are stored."""
    return spark.conf.get("spark.sql.warehouse.dir")


def run_folder(root: str, name: str) -> str:
    """A new folder for one run's output of ``name`` under ``root``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(root, name.replace(".", "_"), f"run-{stamp}-{unique_suffix()}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Make sure that the folder ``path`` exists, and return it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Make ``name`` show the data in ``path``, replacing what it showed before.

    A table of the same columns and types is moved in one catalog operation, and so is the view that stands for a partitioned
    table. A table of another layout is first registered completely under a private name and then takes the
    old one's place. A managed table is never replaced, as dropping it would delete its files.
    """
    exists = spark.catalog.tableExists(name)
    kind = spark.catalog.getTable(name).tableType if exists else None
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; replacing it would delete its data")
    if partition_by:
        version = _version_name(name)
        _register(spark, version, path, schema, fmt, partition_by)
        _show_version(spark, name, version, kind)
        return
    if kind == "VIEW":
        spark.sql(f"DROP VIEW {_quote(name)}")
        exists = False
    if exists:
        layout = lambda fields: [(f.name, f.dataType) for f in fields]
        if layout(spark.table(name).schema) == layout(schema):
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {_quote(name)}")
            return
    fresh = f"{name}_{unique_suffix()}" if exists else name
    _register(spark, fresh, path, schema, fmt, partition_by)
    if exists:
        old = f"{name}_{unique_suffix()}"
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(old)}")
        spark.sql(f"ALTER TABLE {_quote(fresh)} RENAME TO {_quote(name)}")
        spark.sql(f"DROP TABLE {_quote(old)}")  # external: its files stay


def _version_name(name: str) -> str:
    """A new private name for one version of a table, with the time it was made."""
    *database, table = name.split(".")
    return ".".join([*database, f"version_{int(time.time())}_{unique_suffix()}_{table}"])


def _show_version(spark: SparkSession, name: str, version: str, kind: str | None) -> None:
    """Let the view ``name`` show a version, and take versions out of the catalog that no reader can still be opening."""
    query = f"SELECT * FROM {_quote(version)}"
    if kind == "VIEW":
        spark.sql(f"ALTER VIEW {_quote(name)} AS {query}")
    else:
        if kind:
            spark.sql(f"DROP TABLE {_quote(name)}")  # external: its files stay
        spark.sql(f"CREATE VIEW {_quote(name)} AS {query}")
    *database, table = name.split(".")
    pattern = re.compile(rf"version_(\d+)_[0-9a-f]{{12}}_{re.escape(table)}", re.IGNORECASE)
    place = f" IN {_quote('.'.join(database))}" if database else ""
    for row in spark.sql(f"SHOW TABLES{place} LIKE 'version_*_{table}'").collect():
        match = pattern.fullmatch(row.tableName)
        if match and row.tableName.lower() != version.split(".")[-1].lower() and time.time() - int(match[1]) > KEEP_VERSIONS:
            spark.sql(f"DROP TABLE IF EXISTS {_quote('.'.join([*database, row.tableName]))}")


def shown_table(spark: SparkSession, name: str) -> str:
    """The table behind ``name``: the version that its view shows, or itself."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").filter("col_name = 'View Text'").collect():
        if match := re.fullmatch(r"SELECT \* FROM ((?:`[^`]+`\.?)+)", row.data_type):
            return match[1].replace("`", "")
    return name


def _register(spark: SparkSession, name: str, path: str, schema: T.StructType, fmt: str, partition_by: list[str] | None) -> None:
    quoted = _quote(name)
    try:
        # schema and partition columns are read from the written files, keeping column metadata
        spark.sql(f"CREATE TABLE {quoted} USING {fmt} LOCATION '{path}'")
    except AnalysisException:
        # an empty result leaves no files to read the schema from
        data = [f for f in schema if f.name not in (partition_by or [])]
        parts = [schema[c] for c in (partition_by or [])]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
        clause = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {quoted} ({columns}) USING {fmt}{clause} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {quoted} RECOVER PARTITIONS")


def replace_table(df: DataFrame, name: str, root: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing any earlier version atomically.

    The data is written completely to a new folder first; only then is the table pointed at it.
    A failed or stopped run leaves the previous version in place, and a rerun yields one complete
    table. Returns the stored table.
    """
    spark = df.sparkSession
    path = run_folder(root or warehouse_root(spark), name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    point_table(spark, name, path, df.schema, partition_by=partition_by)
    return spark.table(name)


def write_quarantine(df: DataFrame, root: str, name: str) -> str:
    """Write rejected rows to a new run folder under ``root``; returns that folder."""
    path = run_folder(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def create_staging_table(spark: SparkSession, name: str, schema: T.StructType, root: str | None = None) -> str:
    """Drop any earlier table ``name`` and create it empty with the declared column types.

    The table is external over a fresh folder, so dropping an earlier one never deletes files.
    Returns the new folder.
    """
    path = run_folder(root or warehouse_root(spark), name)
    quoted = _quote(name)
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {quoted} ({columns}) USING parquet LOCATION '{path}'")
    return path


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name`` by column position, casting each column to the table's type."""
    spark = df.sparkSession
    target = spark.table(name).schema
    if len(target) != len(df.columns):
        raise ValueError(f"{name} has {len(target)} columns, the rows have {len(df.columns)}")
    cast = df.select(*[df[df.columns[i]].cast(f.dataType).alias(f.name) for i, f in enumerate(target)])
    cast.write.insertInto(name)


def _partition_dirs(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a ``column=value`` folder under ``path`` (a listing, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    return [s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def replace_partitions(df: DataFrame, name: str, root: str | None = None, column: str = "month") -> DataFrame:
    """Store the partitions present in ``df`` as new versions of those partitions of table ``name``.

    The rows are written completely to a new run folder, partitioned by ``column``; then each
    partition of the table that ``df`` holds is pointed at its new folder (or added), one catalog
    operation per partition. Partitions ``df`` does not hold are untouched, so an upsert costs the
    size of the partitions it changes, not of the table. Each partition switches atomically. The
    table is created when missing.
    """
    spark = df.sparkSession
    table = shown_table(spark, name) if spark.catalog.tableExists(name) else None
    if table is None or column not in [c.name for c in spark.catalog.listColumns(table) if c.isPartition]:
        return replace_table(df, name, root, partition_by=[column])
    path = run_folder(root or warehouse_root(spark), name)
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    quoted = _quote(table)
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {quoted}").collect()}
    for value in _partition_dirs(spark, path, column):
        spec = f"`{column}` = '{value}'"
        location = os.path.join(path, f"{column}={value}")
        if f"{column}={value}" in existing:
            spark.sql(f"ALTER TABLE {quoted} PARTITION ({spec}) SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {quoted} ADD PARTITION ({spec}) LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {quoted}")
    return spark.table(name)


def drop_partition(spark: SparkSession, name: str, column: str, value: str) -> None:
    """Take a partition out of table ``name``, if it is there. Its files stay."""
    table = _quote(shown_table(spark, name))
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{column}` = '{value}')")
    spark.sql(f"REFRESH TABLE {table}")
