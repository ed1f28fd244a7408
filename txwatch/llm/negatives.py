"""Hard negatives for training embeddings.

An anchor's positives are the rows of its label with the highest scores; its
hard negatives are rows of other labels that score nearly as high as a positive.
Scores are inner products.

Rows lie along a Hilbert curve through their most varied dimensions, so that
neighbours are alike, and are cut into blocks in that order.  A zone map keeps
the least and greatest value of each dimension per block.  From these, interval
arithmetic bounds all scores of an anchor within a block, and only blocks whose
bounds reach into one of the anchor's windows are read: above its best
positives known so far, then between a positive and the share of it that
negatives must have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm.storage import read, stored

POSITIVES = 5
NEGATIVES = 5
#: Negatives score at least so many hundredths of the positive.
SHARE = 80
#: Dimensions of the Hilbert curve, and bits for each.
CURVE = 16
CURVE_BITS = 3
#: Rows of a block; anchors that are compared together; blocks that one task reads for them.
BLOCK = 1024
ANCHORS = 512
SLICE = 8
HIGHEST = (1 << 63) - 1


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates of
    ``bits`` bits, a row each.

    From the highest bit down, the coordinates name a corner of the current
    cube; the curve inside that corner runs mirrored or with two axes swapped,
    which is undone before the next bit.  The corners' bits, read in Gray code,
    give the position.
    """
    points, size = cells.astype(np.int64).T.copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in range(size):
            upper = (points[axis] >> level) & 1 == 1
            swapped = np.where(upper, 0, (points[0] ^ points[axis]) & lower)
            points[0] ^= np.where(upper, lower, swapped)
            points[axis] ^= swapped
    corner_bits = ((points[:, None, :] >> np.arange(bits - 1, -1, -1)[None, :, None]) & 1).transpose(1, 0, 2).reshape(bits * size, -1)
    position = np.bitwise_xor.accumulate(corner_bits, axis=0)
    return (position << np.arange(bits * size - 1, -1, -1)[:, None]).sum(axis=0)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in floating point where that
    holds them, else as integers."""
    exact = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 2.0**53
    return (left @ right.T).astype(np.int64) if exact else left.astype(np.int64) @ right.astype(np.int64).T


def _keyed(axes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hilbert keys of vectors, from the axes, means and deviations that
    belong to their length."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            keys = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                chosen, mean, deviation = axes[int(size)]
                place = (matrix(batch.column("vector").take(pa.array(rows)))[:, chosen] - mean) / deviation
                cells = np.clip(np.floor((place + 2) * (1 << CURVE_BITS) / 4), 0, (1 << CURVE_BITS) - 1)
                keys[rows] = hilbert_keys(cells)
            yield pa.record_batch([*batch.columns, pa.array(keys)], [*batch.schema.names, "key"])

    return key


def along_the_curve(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, anchor, size, vector) in Hilbert order."""
    values = rows.select("size", F.posexplode("vector").alias("axis", "value")).groupBy("size", "axis")
    axes = {}
    # A row per length and dimension of the vectors, however many vectors there are.
    found = values.agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation")).orderBy("size", F.desc("deviation"), "axis").collect()
    for size, of in groupby(found, lambda r: r["size"]):
        first = [r for r in of][:CURVE]
        axes[size] = tuple(np.array(x) for x in zip(*((r["axis"], r["mean"], r["deviation"] or 1.0) for r in first)))
    keyed = rows.mapInArrow(_keyed(axes), "id long, label long, anchor boolean, size int, vector array<double>, key long")
    return keyed.repartitionByRange("size", "key", "id").sortWithinPartitions("size", "key", "id")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks, and the teams of anchors, in the order of rows.  No
    block or team has vectors of different lengths."""
    first = TaskContext.get().partitionId() << 32
    block = team = first
    rows = anchors = 0
    last = None
    for batch in batches:
        blocks, teams = [], []
        for size, anchor in zip(batch.column("size").to_pylist(), batch.column("anchor").to_pylist()):
            if rows == BLOCK or size != last:
                block, rows = block + 1, 0
            if anchors == ANCHORS or size != last:
                team, anchors = team + 1, 0
            rows, anchors, last = rows + 1, anchors + anchor, size
            blocks.append(block)
            teams.append(team if anchor else None)
        columns = ["id", "label", "size", "vector"]
        yield pa.record_batch([*map(batch.column, columns), pa.array(blocks, pa.int64()), pa.array(teams, pa.int64())], [*columns, "block", "team"])


def runs(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Slices of neighbouring rows that agree in ``columns``."""
    new = np.zeros(len(batch), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= np.diff(np.asarray(batch.column(column))) != 0
    starts = np.flatnonzero(new)
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The zone map: least values, then greatest ones.  A block that is read in
    parts has several entries."""
    for batch in batches:
        for rows in runs(batch, "block"):
            values = matrix(rows.column("vector"))
            bounds = np.concatenate([values.min(axis=0), values.max(axis=0)])
            yield pa.record_batch([*(rows.column(c).slice(0, 1) for c in ("block", "size")), pa.array([bounds], pa.list_(pa.float64()))], ["block", "size", "vector"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors, each with one window for its positives: from the last of
    those in its own block upwards."""
    for batch in batches:
        for rows in runs(batch, "block"):
            chosen = np.flatnonzero(np.asarray(rows.column("team").is_valid()))
            if not len(chosen):
                continue
            values, labels = matrix(rows.column("vector")), np.asarray(rows.column("label"))
            found = scores(values[chosen], values)
            least = []
            for at, row in zip(chosen, found):
                alike = labels == labels[at]
                alike[at] = False
                best = np.sort(row[alike])[::-1]
                least.append([int(best[POSITIVES - 1]) if len(best) >= POSITIVES else -HIGHEST])
            anchors = rows.take(pa.array(chosen))
            names = ["id", "label", "size", "vector", "team"]
            longs = lambda lists: pa.array(lists, pa.list_(pa.int64()))
            yield pa.record_batch(
                [*map(anchors.column, names), longs([[0]] * len(chosen)), longs(least), longs([[HIGHEST]] * len(chosen))], [*names, "of", "low", "high"]
            )


class Team:
    """Anchors that are compared together, with their score windows."""

    def __init__(self, rows: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        self.ids, self.labels, self.values = np.asarray(rows.column("id")), np.asarray(rows.column("label")), matrix(rows.column("vector"))
        self.windows = [list(zip(*w)) for w in zip(*(rows.column(c).to_pylist() for c in ("of", "low", "high")))]

    def blocks_to_read(self, zones: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Blocks whose possible scores reach into a window of some anchor."""
        lowest, highest = np.split(matrix(zones.column("vector")), 2, axis=1)
        above, below = np.maximum(self.values, 0), np.minimum(self.values, 0)
        most, least = above @ highest.T + below @ lowest.T, above @ lowest.T + below @ highest.T
        needed = np.zeros(len(zones), bool)
        for up, down, windows in zip(most, least, self.windows):
            for _, low, high in windows:
                needed |= (up >= low) & (down <= high)
        yield pa.record_batch([column.filter(pa.array(needed)) for column in (zones.column("team"), zones.column("block"))], ["team", "block"])

    def best_rows(self, rows: pa.RecordBatch, same_label: bool, count: int) -> Iterator[pa.RecordBatch]:
        """Per anchor and window the ``count`` best rows, ties by id."""
        ids, labels, out = np.asarray(rows.column("id")), np.asarray(rows.column("label")), []
        for anchor, label, row, windows in zip(self.ids, self.labels, scores(self.values, matrix(rows.column("vector"))), self.windows):
            fits = (labels == label) & (ids != anchor) if same_label else labels != label
            for of, low, high in windows:
                inside = np.flatnonzero(fits & (row >= low) & (row <= high))
                for at in inside[np.lexsort((ids[inside], -row[inside]))[:count]]:
                    out.append((anchor, of, high, ids[at], row[at]))
        names = ["anchor_id", "of", "high", "id", "score"]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (np.array(out, np.int64).reshape(-1, len(names)).T)], names)


def _by_team(compare: Callable[[Team, pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``compare`` to each team and the rows that follow it, a batch at
    a time."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, anchors, team = None, [], None
        for batch in batches:
            for rows in runs(batch, "team", "part", "compared"):
                this = (rows.column("team")[0], rows.column("part")[0])
                if this != key:
                    key, anchors, team = this, [], None
                if not rows.column("compared")[0].as_py():
                    anchors.append(rows)
                    continue
                team = team or Team(anchors)
                yield from compare(team, rows)

    return stream


def part_of(block: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(block), F.lit(parts)).cast("int")


def compare(anchors: DataFrame, rows: DataFrame, parts: int, function, schema: str) -> DataFrame:
    """Bring each team of anchors together with the rows that name it.

    Rows come in ``parts`` by block, each a task of its own, in which they
    stream past the team; only the team is held in memory."""
    none = lambda *names: [F.lit(None).cast("array<long>").alias(n) for n in names]
    columns = ["team", "part", "compared", "id", "block", "label", "vector"]
    sent = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        *columns[:2], F.lit(0).alias("compared"), "id", F.lit(None).cast("long").alias("block"), "label", "vector", "of", "low", "high"
    )
    both = sent.unionByName(rows.select("team", part_of(F.col("block"), parts).alias("part"), F.lit(1).alias("compared"), *columns[3:], *none("of", "low", "high")))
    return both.repartition("team", "part").sortWithinPartitions("team", "part", "compared").mapInArrow(_by_team(function), schema)


def search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, count: int, same_label: bool, best: int) -> DataFrame:
    """The ``best`` rows of each anchor's windows: anchor_id, of (the window's
    name), high, id, score and rank.  ``count`` is the number of blocks."""
    parts = -(-count // (SLICE * BLOCK))
    teams = anchors.select("team", "size").distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    zones = zones.withColumn("part", part_of(F.col("block"), parts)).join(teams, ["size", "part"])
    empty = [F.lit(None).cast("long").alias(c) for c in ("id", "label")]
    wanted = compare(anchors, zones.select("team", "block", "vector", *empty), parts, Team.blocks_to_read, "team long, block long")
    wanted = stored(wanted.distinct(), "blocks-to-read")
    find = lambda team, rows: team.best_rows(rows, same_label, best)
    found = compare(anchors, blocks.drop("team").join(wanted, "block"), -(-count // SLICE), find, "anchor_id long, of long, high long, id long, score long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "id")
    return stored(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best), "best-rows")


def larger_teams(anchors: DataFrame) -> DataFrame:
    """Neighbouring small teams as one, of up to twice ANCHORS: each team reads
    its blocks anew, and many partitions leave many small teams."""
    # One row per team.
    sizes = anchors.groupBy("size", "team").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("team").rowsBetween(Window.unboundedPreceding, -1)
    grouped = sizes.withColumn("group", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / ANCHORS))
    names = grouped.select("team", F.min("team").over(Window.partitionBy("size", "group")).alias("joined"))
    return stored(anchors.join(names, "team").drop("team").withColumnRenamed("joined", "team"), "teams")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, share: int = SHARE) -> DataFrame:
    """For every anchor and each of its ``positives`` the ``negatives`` rows of
    other labels that score highest, up to the positive's score and from
    ``share`` hundredths of it: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    ``vectors`` has id, label and vector, an array of whole numbers as double;
    ``anchor`` tells which rows are anchors.  Rows with a null id or label, or with a
    null, infinite or NaN component take no part.  Of rows that share an id, the
    smallest counts.  Vectors of different lengths are not compared.  Equal scores
    rank by id.  Scores must fit into a long.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter("id is not null and label is not null").filter(F.coalesce(~odd, F.lit(False)) & (F.size("vector") > 0))
    single = usable.groupBy("id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("id", "row.*")
    rows = stored(single.select("id", "label", anchor.alias("anchor"), F.size("vector").alias("size"), "vector"), "vectors")
    blocks = stored(along_the_curve(rows).mapInArrow(_blocks, "id long, label long, size int, vector array<double>, block long, team long"), "vector-blocks")
    zones = stored(blocks.mapInArrow(_zones, "block long, size int, vector array<double>"), "zone-map")
    count = max(1, zones.select("block").distinct().count())
    window = "of array<long>, low array<long>, high array<long>"
    anchors = stored(blocks.mapInArrow(_anchors, f"id long, label long, size int, vector array<double>, team long, {window}"), "anchors")
    anchors = larger_teams(anchors)
    best = search(anchors, blocks, zones, count, True, positives)
    # The least score that negatives need, rounded up; above the positive's own if that is negative.
    low = F.expr(f"({share} * score + 99) div 100")
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(*(F.collect_list(c).alias(n) for c, n in ((F.col("id"), "of"), (low, "low"), (F.col("score"), "high"))))
    found = search(anchors.drop("of", "low", "high").join(windows, "id"), blocks, zones, count, False, negatives)
    return found.select(
        "anchor_id", F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    A seventh of the labels is moved on by one, so that alike vectors of another
    label exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * 256).cast("double")))
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), moved.alias("label"), whole.alias("vector"))
    return hard_negatives(vectors, F.col("id") % 100 == 0)
