"""Near-duplicate embeddings by collision counting on projections.

Vectors are sorted along many random directions.  Around each vector lies a
window on every direction; two similar vectors fall into each other's window
on nearly all of them, others on few.  Pairs that collide often enough are
verified by their cosine.

To keep this from comparing everything with everything, it happens inside
cells: the signs of a vector's projections on a few more directions name its
cell, in several independent tables, and similar vectors share a cell in some
table with near certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.components import connected_components
from txwatch.llm.storage import read, stored

LEAST_COSINE = 0.93
#: Tables and signs per cell: at cosine 0.93 a pair shares a cell with chance 0.995, at 0.98 nearly always.
TABLES = 12
SIGNS = 8
DIRECTIONS = 16
#: Half the window, in standard deviations of the difference of two vectors at LEAST_COSINE.
WINDOW = 2.5
RECALL = 0.999
#: Cells with more vectors are split into blocks, and each pair of blocks is a task's unit of work.
CROWDED = 2048


def directions(count: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, count))


def least_collisions(count: int = DIRECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The highest number of collisions that a pair at LEAST_COSINE reaches
    with chance ``recall``."""
    p = erf(window / sqrt(2))
    reached = 0.0
    for k in range(count, -1, -1):
        reached += comb(count, k) * p**k * (1 - p) ** (count - k)
        if reached >= recall:
            return k
    return 0


def unit_rows(lists: pa.ListArray) -> np.ndarray:
    rows = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cell of each vector in every table.  A batch may mix lengths."""
    for batch in batches:
        sizes = np.diff(np.asarray(batch.column("embedding").offsets))
        cells = np.zeros((len(sizes), TABLES), np.int32)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = unit_rows(batch.column("embedding").take(pa.array(rows)))
            signs = (units @ directions(TABLES * SIGNS, size, 1) > 0).reshape(len(rows), TABLES, SIGNS)
            cells[rows] = signs @ (1 << np.arange(SIGNS))
        yield pa.record_batch(
            [*(batch.column(c) for c in ("id", "label", "copies", "embedding")), pa.array(list(cells), pa.list_(pa.int32()))],
            ["id", "label", "copies", "embedding", "cells"],
        )


def colliding(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that fall into each other's windows often enough."""
    lines = directions(DIRECTIONS, left.shape[1], 2)
    reach = WINDOW * sqrt(2 - 2 * LEAST_COSINE)
    counts = np.zeros((len(left), len(right)), np.uint8)
    for centre, value in zip((left @ lines).T, (right @ lines).T):
        order = np.argsort(value)
        rank = np.empty(len(value), np.int32)
        rank[order] = np.arange(len(value))
        first = np.searchsorted(value[order], centre - reach, "left")[:, None]
        end = np.searchsorted(value[order], centre + reach, "right")[:, None]
        counts += (rank >= first) & (rank < end)
    return np.nonzero(counts >= least_collisions())


def smallest_reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of the nodes 0 to count - 1 the smallest node that the links
    (a, b) lead to, over any number of others."""
    name = np.arange(count)
    while len(a):
        low = np.minimum(a, b)
        np.minimum.at(name, a, low)
        np.minimum.at(name, b, low)
        while (name[name] != name).any():
            name = name[name]
        a, b = name[a], name[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return name


def cell_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links inside one cell or between two of its blocks: per vector the
    number of vectors linked, copies counted, and the smallest id that its
    links lead to, directly or over others.

    A pair that shares a cell in an earlier table is left to that table.
    """
    none = pd.DataFrame({"id": [], "links": [], "near": []}).astype("int64")
    table, low, high = (int(rows[c].iloc[0]) for c in ("table", "low", "high"))
    sides = [rows] if low == high else [rows[rows["block"] == low], rows[rows["block"] == high]]
    if min(map(len, sides)) < (2 if low == high else 1):
        return none
    left, right = sides[0], sides[-1]
    u, v = (unit_rows(pa.array(s["embedding"].to_list())) for s in (left, right))
    a, b = colliding(u, v)
    if low == high:
        a, b = a[a < b], b[a < b]
    x, y = np.stack(left["cells"].to_list())[:, :table], np.stack(right["cells"].to_list())[:, :table]
    near = ((u[a] * v[b]).sum(axis=1) >= LEAST_COSINE) & ~(x[a] == y[b]).any(axis=1)
    a, b = a[near], b[near]
    if not len(a):
        return none
    ids, places = np.unique(np.concatenate([left["id"].to_numpy()[a], right["id"].to_numpy()[b]]), return_inverse=True)
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, places, np.concatenate([right["copies"].to_numpy()[b], left["copies"].to_numpy()[a]]))
    near = ids[smallest_reached(places[: len(a)], places[len(a) :], len(ids))]
    return pd.DataFrame({"id": ids, "links": links, "near": near})


GROUP = ["table", "label", "size", "cell", "low", "high"]


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply cell_links to each run of rows with equal GROUP columns."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        new = (batch[GROUP] != batch[GROUP].shift()).any(axis=1).to_numpy()
        starts = [*np.flatnonzero(new), len(batch)]
        if rest and len(batch) and (batch[GROUP].iloc[0] == rest[-1][GROUP].iloc[-1]).all():
            starts = starts[1:]
            rest.append(batch.iloc[: starts[0]])
            if starts[0] == len(batch):
                continue
        if rest:
            yield cell_links(pd.concat(rest))
        for start, end in zip(starts, starts[1:-1]):
            if end - start > 1:
                yield cell_links(batch.iloc[start:end])
        rest = [batch.iloc[starts[-2] :]] if len(starts) > 1 else []
    if rest:
        yield cell_links(pd.concat(rest))


def comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or NaN component,
    and not all zero."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Columns vec_id, n_links, component_id and kept, one row per row of
    ``vectors`` (vec_id, embedding, label).

    Vectors of equal, non-null label and length whose cosine is LEAST_COSINE
    or more are linked.  Identical ones are compared once and counted as
    often as they occur.  Vectors that cannot be compared stand alone.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", "embedding")
    usable = comparable(F.col("embedding")) & F.col("label").isNotNull()
    keys = F.when(usable, F.struct("label", F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("g")))
    keyed = rows.withColumn("key", keys)
    first = stored(
        keyed.filter("key is not null").groupBy("key").agg(F.count("*").alias("copies"), F.min(F.struct("id", "embedding")).alias("first"))
        .select("key", "copies", "first.*"),
        "vectors",
    )
    placed = first.select("id", F.col("key.label").cast("long").alias("label"), "copies", "embedding").mapInArrow(
        _cells, "id long, label long, copies long, embedding array<float>, cells array<int>"
    )
    spread = stored(placed, "cells").select("*", F.size("embedding").alias("size"), F.posexplode("cells").alias("table", "cell"))
    crowded = stored(
        spread.groupBy("table", "label", "size", "cell").count().filter(F.col("count") > CROWDED)
        .select("table", "label", "size", "cell", F.ceil(F.col("count") / CROWDED).cast("int").alias("blocks")),
        "crowded",
    )
    block = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int")
    units = (
        spread.join(crowded, ["table", "label", "size", "cell"], "left")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .select("id", "copies", "embedding", "cells", "block", "table", "label", "size", "cell",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    links = stored(
        units.repartition(*GROUP).sortWithinPartitions(*GROUP, "id").mapInPandas(_links, "id long, links long, near long"), "vector-links"
    )
    counts = stored(links.groupBy("id").agg(F.sum("links").alias("links")), "vector-counts")
    groups = stored(connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b"))), "vector-groups")
    named = stored(
        first.select("key", "copies", F.col("id").alias("first"))
        .join(counts.withColumnRenamed("id", "first"), "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("key", F.coalesce("component", "first").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n")),
        "vector-classes",
    )
    component = F.coalesce("component", "id")
    return keyed.select("id", "key").join(named, "key", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return similar_vectors(read(spark, data_dir, "embeddings"))
