"""Writing store tables to new locations and publishing them atomically.

Parquet has no UPDATE or MERGE, so every job that changes a table writes a
complete new copy to a location that did not exist before, and only then
writes a ``_PUBLISHED`` marker; readers take a location only once its marker
exists.  Inputs are never overwritten.

Owner-scoped tables are laid out by ``user_id`` ranges and sorted within
files, so Parquet row-group statistics prune owner and id lookups; the data
is never partitioned into one folder per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake import schemas
from tasklake.sources.tables import check_schema, read_table, table_path

PUBLISHED_MARKER = "_PUBLISHED"

# Sort order of each store table inside its files.
LAYOUT = {
    "users": ["id"],
    "tasks": ["user_id", "created_at", "id"],
    "tags": ["user_id", "id"],
    "task_tags": ["user_id", "task_id", "tag_id"],
    "reminders": ["user_id", "task_id", "remind_at"],
}


def laid_out(df: DataFrame, name: str) -> DataFrame:
    """``df`` in the key ranges of its files.  Equal rows share a range, so ``distinct`` moves no row after this."""
    return df.repartitionByRange(*LAYOUT[name])


def write_table(df: DataFrame, folder: str, name: str, layout: bool = True, in_ranges: bool = False) -> str:
    """Write ``df`` as ``<folder>/<name>.parquet``; the path must be new.

    ``in_ranges`` says that the rows come from :func:`laid_out` and need only be sorted.
    """
    path = table_path(folder, name)
    out = df
    if layout and name in LAYOUT:
        out = (df if in_ranges else laid_out(df, name)).sortWithinPartitions(*LAYOUT[name])
    out.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, folder: str, tables: list[str]) -> str:
    """Mark a fully written location as ready to read."""
    spark.createDataFrame([(t,) for t in tables], "table_name string").coalesce(1) \
        .write.mode("errorifexists").text(f"{folder.rstrip('/')}/{PUBLISHED_MARKER}")
    return folder


def is_published(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.text(f"{folder.rstrip('/')}/{PUBLISHED_MARKER}").limit(1).collect()
        return True
    except Exception:
        return False


def write_store(spark: SparkSession, tables: dict, folder: str, layout: bool = True, in_ranges: bool = False) -> str:
    """Write every table of ``tables`` under ``folder``, then publish it."""
    for name, df in tables.items():
        write_table(df, folder, name, layout, in_ranges)
    return publish(spark, folder, list(tables))


def scan_tables(store: dict) -> DataFrame:
    """Rows, distinct first-column keys and NULL keys of each store table.

    One aggregation per table with map-side partial aggregation; the five
    one-row results are unioned.
    """
    parts = []
    for name, df in store.items():
        key = df.columns[0]
        parts.append(df.agg(F.count("*").alias("rows"),
                            F.count_distinct(F.col(key)).alias("distinct_keys"),
                            F.count_if(F.col(key).isNull()).alias("null_keys"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_keys",
                             "null_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_store_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Typed read of the five tables, repeats dropped, written to ``target``.

    Fails when a table's stored schema differs from its declared schema.
    Returns per table the rows read and the distinct rows written, counted
    from the written files.
    """
    report = []
    for name, schema in schemas.STORE_TABLES.items():
        df = read_table(spark, source, name)
        write_table(df.distinct(), target, name)
        report.append((name, df))
    publish(spark, target, list(schemas.STORE_TABLES))
    parts = []
    for name, df in report:
        written = spark.read.schema(schemas.STORE_TABLES[name]).parquet(table_path(target, name))
        check_schema(written.schema, schemas.STORE_TABLES[name], name)
        parts.append(df.agg(F.count("*").alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read",
            F.lit(0).cast("long").alias("rows_written")))
        parts.append(written.agg(F.count("*").alias("rows_written")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows_read"),
            "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.sum("rows_read").alias("rows_read"),
                                         F.sum("rows_written").alias("rows_written"))


def write_tables(spark: SparkSession, store: dict, target: str) -> DataFrame:
    """Persist the store tables unchanged under ``target``, then publish it.

    Returns the rows written per table, counted from the written files.
    """
    write_store(spark, store, target)
    parts = []
    for name in store:
        written = spark.read.schema(schemas.STORE_TABLES[name]).parquet(table_path(target, name))
        parts.append(written.agg(F.count("*").alias("rows_written"))
                     .select(F.lit(name).alias("table_name"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
