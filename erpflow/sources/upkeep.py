"""Table upkeep: purge, append, back up, create checked tables, migrate formats.

Parquet tables cannot be changed in place, so every change writes a new
version of the table (overwrite through Spark's commit protocol) computed from
the old one. Catalog work (namespaces, described tables, table properties)
goes through Spark SQL DDL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpflow.functions.exprs import first_key_part_null
from erpflow.sources.warehouse import Warehouse


def _values(value: str | Sequence[str]) -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def purge_counts(tables: Mapping[str, tuple[DataFrame, str]], value: str | Sequence[str]) -> DataFrame:
    """Rows per table whose key column equals ``value`` (or one of several values) exactly; 0 when none.

    One filtered count per table; the per-table rows are unioned.
    """
    values = _values(value)
    parts = [
        df.agg(F.count(F.when(F.col(col).isin(values), F.lit(1))).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, (df, col) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def without_value(df: DataFrame, column: str, value: str | Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is none of the values; rows with NULL there stay."""
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(_values(value)))


def purge_value(
    warehouse: Warehouse, tables: Mapping[str, tuple[DataFrame, str]], value: str | Sequence[str]
) -> DataFrame:
    """Rewrite each table without the rows holding ``value``; report removed and remaining rows.

    Each table is counted once (all rows and matching rows in one
    aggregation) and filtered into its new version in the warehouse (a
    map-only job, no shuffle).
    """
    parts = []
    for name, (df, col) in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(col).isin(_values(value)), F.lit(1))).alias("rows_removed"),
        ).first()
        warehouse.write(without_value(df, col, value), name)
        removed = int(counts["rows_removed"])
        parts.append((name, removed, int(counts["rows"]) - removed))
    return warehouse.spark.createDataFrame(parts, "table_name string, rows_removed bigint, rows_remaining bigint")


def append_by_position(warehouse: Warehouse, source: DataFrame, target: str) -> DataFrame:
    """Append every row of ``source`` to table ``target``, column i to column i, keeping duplicates.

    The existing files of the target are not rewritten; new files are added.
    """
    existing = warehouse.read(target)
    if len(existing.columns) != len(source.columns):
        raise ValueError(
            f"cannot append {len(source.columns)} columns to {target!r} with {len(existing.columns)} columns"
        )
    aligned = source.select(
        *[F.col(s).cast(f.dataType).alias(f.name) for s, f in zip(source.columns, existing.schema.fields)]
    )
    return warehouse.append(aligned, target)


def backup_table(warehouse: Warehouse, source: DataFrame, backup_name: str) -> DataFrame:
    """Write a full copy of ``source`` as ``backup_name``, replacing an older copy."""
    return warehouse.write(source, backup_name)


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


def create_checked_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    descriptions: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Create a described table whose required columns refuse NULL, then fill it.

    The table is declared with a comment on every column and ``NOT NULL`` on
    the required ones. File-based tables do not enforce ``NOT NULL`` on write,
    so the rows are checked first: if any required column holds NULL, nothing
    is written and :class:`ValueError` is raised. The check is one filtered
    ``limit(1)`` job, so it stops at the first offending row.
    """
    if df.filter(first_key_part_null(required)).limit(1).count() > 0:
        raise ValueError(f"refusing to write {table}: NULL in a required column ({', '.join(required)})")
    cols = []
    for f in df.schema.fields:
        text = descriptions.get(f.name, f.name).replace("'", "''")
        null = " NOT NULL" if f.name in required else ""
        cols.append(f"`{f.name}` {_sql_type(f.dataType)}{null} COMMENT '{text}'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({', '.join(cols)}) USING parquet LOCATION '{location}'")
    df.select(*[F.col(f.name) for f in df.schema.fields]).write.insertInto(table, overwrite=True)
    return spark.table(table)


def migrate_table(
    spark: SparkSession,
    source: DataFrame,
    namespace: str,
    table: str,
    location: str,
    table_format: str = "parquet",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recreate ``namespace.table`` in ``table_format`` with table properties and copy ``source`` into it.

    Creates the namespace if missing, drops an older table of that name,
    declares the new table with its format and properties, and overwrites its
    data with every source row. ``table_format`` is any format the session can
    write (``parquet`` here; ``iceberg`` or ``delta`` where their catalogs are
    installed).
    """
    name = f"{namespace}.{table}"
    props = properties or {}
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in source.schema.fields)
    tblprops = ""
    if props:
        tblprops = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in props.items()) + ")"
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {table_format} LOCATION '{location}'{tblprops}")
    source.write.insertInto(name, overwrite=True)
    return spark.table(name)


def split_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct rows of a table with ``copies``, how often each stands there, and ``conflict``: its key has other rows too.

    NULL equals NULL. Repeated rows are counted before rows of one key meet.
    """
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return distinct.withColumn("conflict", F.count("*").over(Window.partitionBy(*keys)) > 1)


def migrate_unique(
    spark: SparkSession, source: DataFrame, keys: Sequence[str], namespace: str, table: str, location: str, **options
) -> dict[str, int]:
    """Copy a table into ``namespace.table`` so that every key stands once; see :func:`migrate_table` for ``options``.

    Repeated rows are copied once. Where a key has several different rows, all of them go to ``<table>_quarantine`` instead.
    Returns the number of rows read, dropped, set aside and copied. Raises ``RuntimeError`` if the written tables
    don't hold what was read.
    """
    split = f"{location}/{table}_split"
    split_by_key(source, keys).write.parquet(split)
    rows = spark.read.parquet(split)
    found = {r["conflict"]: r for r in rows.groupBy("conflict").agg(F.sum("copies").alias("read"), F.count("*").alias("kept")).collect()}
    counts = {"rows_read": sum(r["read"] for r in found.values())}
    for conflict, name in ((True, f"{table}_quarantine"), (False, table)):
        part = rows.filter(F.col("conflict") == conflict).select(source.columns)
        written = migrate_table(spark, part, namespace, name, f"{location}/{name}", **options)
        counts["rows_quarantined" if conflict else "rows_migrated"] = n = written.count()
        if n != (found[conflict]["kept"] if conflict in found else 0):
            raise RuntimeError(f"{namespace}.{name} holds {n} rows, not those that were read")
    counts["repeats_dropped"] = counts["rows_read"] - counts["rows_quarantined"] - counts["rows_migrated"]
    return counts
