"""Delimited text sources and catalog tables.

Text feeds are read with an explicit schema (a real CSV reader, so quoted
separators survive), then landed as a dated partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.sources import sinks


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
             header: bool = True, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Delimited text with a header row, read with the given schema."""
    return (spark.read.option("header", header).option("sep", sep).option("quote", '"')
                 .option("escape", '"').option("dateFormat", date_format)
                 .option("mode", "PERMISSIVE").schema(schema).csv(path))


def land_delimited(spark: SparkSession, src: str, schema: T.StructType | str, target: str,
                   d: _dt.date, sep: str = "\t") -> DataFrame:
    """Load a delimited file into partition ``dt = d`` of ``target``.

    Rerunning the same day replaces the partition instead of appending.
    """
    df = read_csv(spark, src, schema, sep=sep).withColumn("dt", F.lit(d))
    sinks.write_snapshot(df, target, d)
    return spark.read.parquet(target).where(F.col("dt") == F.lit(d))


def create_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet",
                 partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Save ``df`` as a catalog table; with ``path`` the table is external."""
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
