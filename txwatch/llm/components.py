"""Groups that links between rows form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node that links lead to) for
    every node of the table ``links`` (a, b).

    Each step names every node after the first of its neighbours and itself,
    then links the names instead of the nodes, until no link is left.  First
    is by id in one step, which folds a star at once, and by a hash in the
    next, which halves long chains.  Every step is a job over the links that
    remain; its results are written to shared storage.
    """
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b").distinct(), "links")
    members, step = None, 0
    while not edges.isEmpty():
        order = (lambda c: c) if step % 2 == 0 else (lambda c, step=step: F.xxhash64(c, F.lit(step)))
        ranked = lambda c: F.struct(order(F.col(c)).alias("rank"), F.col(c).alias("id"))
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        names = stored(
            both.groupBy("a").agg(F.min(ranked("b")).alias("near")).select(
                F.col("a").alias("node"), F.least(ranked("a"), F.col("near"))["id"].alias("name")
            ),
            "names",
        )
        if members is None:
            members = names
        else:
            renamed = names.select(F.col("node").alias("name"), F.col("name").alias("newer"))
            members = stored(
                members.join(renamed, "name", "left").select("node", F.coalesce("newer", "name").alias("name")), "members"
            )
        for side in ("a", "b"):
            edges = edges.join(names.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("name", side)
        edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "links")
        step += 1
    if members is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = stored(members.groupBy("name").agg(F.min("node").alias("component")), "components")
    return members.join(smallest, "name").select("node", "component")
