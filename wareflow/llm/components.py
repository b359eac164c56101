"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to.

    ``links`` has the long columns ``a`` and ``b``.  Each round hangs every
    node's larger and then smaller neighbours below the smallest one, until all
    hang below their component's smallest node.  Smallest nodes themselves, and
    nodes without links, have no row.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        hung = both.join(lowest, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        moved = hung.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(moved.where("u != v").unionByName(
            lowest.withColumnRenamed("low", "v")).distinct(), "links")


def label_documents(sets: DataFrame, linked: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` and ``component_id``, the smallest id connected.

    ``sets`` has each document's ``doc_id``, the ``key`` of its set and the
    set's ``size``; ``linked`` the components of these keys.  Empty sets are
    connected with nothing.
    """
    grouped = sets.join(linked.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    smallest = grouped.where("size > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
