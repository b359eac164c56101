"""Links between similar rows of a group, found without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.llm.components import connected_components
from wareflow.llm.tables import stored

TASK_WEIGHT = 1 << 22

Compare = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def connect(table: pa.Table, compare: Compare) -> pa.Table:
    """Links that connect the similar rows of every part of ``table``.

    Each asking row is compared only with rows that stay in the part and that
    nothing connects with it yet.  ``compare`` takes the table and returns a function that says which of
    the rows (second argument) are similar to one row (first argument).
    """
    keys = table["key"].to_numpy()
    asks, stays = (table[x].to_numpy(zero_copy_only=False) for x in ("asks", "stays"))
    order = np.lexsort((keys, table["part"].to_numpy(), table["group"].to_numpy()))
    place = np.stack([table["group"].to_numpy(), table["part"].to_numpy()], 1)[order]
    cuts = np.flatnonzero((place[1:] != place[:-1]).any(1)) + 1
    similar, left, right = compare(table), [], []
    for rows in np.split(order, cuts):
        group, at_home = np.arange(len(rows)), stays[rows]
        for i in np.flatnonzero(asks[rows]):
            apart = np.flatnonzero(at_home & (group != group[i]))
            if not len(apart):
                continue
            near = apart[similar(rows[i], rows[apart])]
            if len(near):
                _, first = np.unique(group[near], return_index=True)
                left.append(np.full(len(first), keys[rows[i]]))
                right.append(keys[rows[near[first]]])
                group[np.isin(group, group[near])] = group[i]
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def linked_in_groups(rows: DataFrame, weight: Column, compare: Compare) -> DataFrame:
    """``a`` and ``b``: links that connect the similar rows of each ``group``.

    ``rows`` has ``group``, ``key`` (unique in its group) and what ``compare``
    reads; ``weight`` says how much of ``TASK_WEIGHT`` a row takes up in a task.
    A group that weighs more is dealt into parts.  Every part first meets one
    row of each other part, which joins what is similar to most of the group.
    Only rows left outside the group's largest component then meet all parts,
    so the work grows with the group and not with its square, unless the group
    falls into many pieces.
    """
    columns = rows.columns
    sizes = rows.groupBy("group").agg(F.count("*").alias("members"), F.sum(weight).alias("total"))
    sizes = sizes.where("members > 1").select(
        "group", F.ceil(F.col("total") / TASK_WEIGHT).cast("int").alias("parts"))
    dealt = stored(rows.join(sizes, "group").withColumn(
        "part", F.pmod(F.xxhash64("key"), "parts").cast("int")), "dealt-groups")
    tasks = 1 + dealt.agg(F.sum(weight)).first()[0] // TASK_WEIGHT if dealt.head(1) else 1

    def links_of(parts: DataFrame) -> DataFrame:
        spread = parts.withColumn("task", F.pmod(F.xxhash64("group", "part"), F.lit(4 * tasks)))
        return spread.groupBy("task").applyInArrow(
            lambda table: connect(table, compare), "a long, b long")

    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    large = dealt.where("parts > 1")
    heads = large.join(large.groupBy("group", "part").agg(F.min("key").alias("key")),
                       ["group", "part", "key"])
    visits = heads.withColumnRenamed("part", "home").withColumn("part", every).where("part != home")
    both = dealt.withColumn("stays", F.lit(True)).unionByName(
        visits.select(*dealt.columns, F.lit(False).alias("stays"))).withColumn("asks", F.lit(True))
    links = stored(links_of(both), "links")
    if not large.head(1):
        return links
    found = connected_components(links).withColumnRenamed("node", "key")
    large = large.join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))
    largest = large.groupBy("group", "component").count().groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    asks = F.col("component") != F.col("largest")
    stock = large.join(largest, "group").withColumns({"asks": asks, "stays": F.lit(True)})
    outside = stock.where("asks")
    asking = outside.withColumnRenamed("part", "home").withColumn("part", every).where(
        "part != home").withColumn("stays", F.lit(False))
    stock = stock.join(outside.select("group").distinct(), "group", "left_semi")
    both = stock.unionByName(asking.select(*stock.columns))
    return links.union(links_of(both.select(*columns, "part", "asks", "stays")))
