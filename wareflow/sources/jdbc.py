"""Relational database input and output over Spark's JDBC source.

Reads are split into parallel range partitions on a numeric key; writes go
out from every task in batches.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types kept as they are when landing source tables; others -> text.
_KEPT = (T.IntegerType, T.ShortType, T.ByteType, T.LongType, T.DecimalType)


def serving_columns(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text; other types pass through."""
    cols = []
    for f in df.schema.fields:
        nested = isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        cols.append(F.to_json(F.col(f.name)).alias(f.name) if nested else F.col(f.name))
    return df.select(*cols)


def string_column_types(df: DataFrame, width: int = 512) -> str:
    """``createTableColumnTypes`` value giving every text column VARCHAR(width)."""
    return ", ".join(f"{f.name} VARCHAR({width})" for f in df.schema.fields
                     if isinstance(f.dataType, T.StringType))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000, mode: str = "overwrite") -> None:
    """Overwrite (or append to) a serving table, batching inserts per task."""
    out = serving_columns(df)
    writer = (out.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
                 .option("batchsize", batch_size))
    types = string_column_types(out)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                  properties: dict | None = None, batch_size: int = 10_000) -> DataFrame:
    """Copy every non-temporary table (names not starting ``tmp_``) to the database.

    One failing table does not stop the rest; the result has one status row
    per table.
    """
    status = []
    for name, df in sorted(tables.items()):
        if name.startswith("tmp_"):
            continue
        try:
            write_jdbc(df, url, name, properties, batch_size)
            status.append((name, "ok", None))
        except Exception as exc:
            status.append((name, "failed", str(exc)[:1000]))
    return spark.createDataFrame(status, "table_name string, status string, error string")


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int = 64) -> DataFrame:
    """A source table read in ``num_partitions`` parallel key ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", lower).option("upperBound", upper)
                        .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def land_raw(df: DataFrame, d: _dt.date) -> DataFrame:
    """Raw-layer form of a source table: integer and decimal types kept,
    every other column as text, stamped with load date ``d``."""
    cols = [F.col(f.name) if isinstance(f.dataType, _KEPT) else F.col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields]
    return df.select(*cols, F.lit(d).alias("dt"))
