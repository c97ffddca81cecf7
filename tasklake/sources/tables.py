"""Typed reads of the store tables and request logs.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files).  Reads use the declared schema so that Parquet column pruning and
filter pushdown apply, and the file's own schema is checked first so that an
extract with renamed or re-typed columns fails loudly instead of reading
NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tasklake import schemas


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _comparable(dtype: T.DataType) -> str:
    # TIMESTAMP WITH TIME ZONE and local timestamps are distinct; keep them so.
    return dtype.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    want = [(f.name, _comparable(f.dataType)) for f in declared.fields]
    got = [(f.name, _comparable(f.dataType)) for f in found.fields]
    if want != got:
        raise SchemaMismatch(f"table {name}: expected columns {want}, found {got}")


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None, check: bool = True) -> DataFrame:
    """Read one table with its declared schema; fail if the file disagrees."""
    declared = schema or schemas.ALL_TABLES[name]
    path = table_path(folder, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, folder: str, names, check: bool = True) -> dict:
    return {name: read_table(spark, folder, name, check=check) for name in names}


def read_store(spark: SparkSession, folder: str, check: bool = True) -> dict:
    """The five store tables as a dict of DataFrames."""
    return read_tables(spark, folder, schemas.STORE_TABLES, check=check)


