"""Near-duplicate documents by order min-hash.

A document is the sequence of its five-word shingles, each labelled with its
occurrence number, so that all are different.  For several hash functions the
sketch takes the shingles with the smallest hashes and keeps them in text
order; documents agree in such an element only if they share these shingles
and their order, which follows edit similarity.  All documents that agree in
an element are compared with each other: first by the number of shingles they
share, then, where that allows it, by aligning their shingle sequences.  Those
alike enough are linked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.components import connected_components
from txwatch.llm.storage import read, stored
from txwatch.llm.words import words

SHINGLE = 5
SIMILARITY = 0.8
#: Hash functions, each giving one sketch element from so many shingles.  Two documents of similarity 0.8 agree in an
#: element with chance 0.5, so all but one pair in 4,000 agree in some of the twelve.
ELEMENTS = 12
TAKEN = 3
#: Groups with more documents or shingles are split into blocks, and each pair of blocks is a task's unit of work.
CROWDED = 1024
CROWDED_SHINGLES = 2_000_000
#: Shingles counted at a time when documents of a group are compared.
COLUMNS = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = (np.arange(1, ELEMENTS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def shingles(found: list[bytes], size: int = SHINGLE) -> np.ndarray:
    """Hashes of the runs of ``size`` words, repeated ones told apart by
    their occurrence number.  A shorter text is one run."""
    codes = np.fromiter(map(crc32, found), np.uint64, len(found))
    if not len(codes):
        return codes
    runs = np.zeros(max(1, len(codes) - size + 1), np.uint64)
    for i in range(min(size, len(codes))):
        runs = runs * MIX + codes[i : i + len(runs)] + np.uint64(1)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if not new.all():
        at = np.arange(len(runs))
        occurrence = np.empty(len(runs), np.uint64)
        occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        runs = runs + occurrence * np.uint64(0xA24BAED4963EE407)
    return runs ^ (runs >> np.uint64(31))


def sketch(labelled: np.ndarray) -> np.ndarray:
    elements = np.empty(ELEMENTS, np.uint64)
    for i, seed in enumerate(SEEDS):
        hashed = labelled * seed
        hashed ^= hashed >> np.uint64(29)
        hashed *= MIX
        near = np.arange(len(hashed))
        if len(hashed) > 200:
            few = np.flatnonzero(hashed < np.uint64(int(30 / len(hashed) * 2.0**64)))
            near = few if len(few) >= TAKEN else near
        first = near[np.argsort(hashed[near], kind="stable")[:TAKEN]]
        element = np.uint64(i)
        for value in hashed[np.sort(first)]:
            element = element * MIX + value
        elements[i] = element
    return elements


def alignment(left: np.ndarray, right: np.ndarray) -> float:
    """Similarity of two labelled shingle sequences: aligned shingles over
    all different places, counting only what both have in the same order.

    As labelled shingles do not repeat, the best alignment is the longest
    rising run of matched places.  Matches off the diagonal by more than the
    similarity sought allows are outside the band and left out.
    """
    if not len(left) or not len(right):
        return 0.0
    total = len(left) + len(right)
    _, a, b = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    band = (1 - SIMILARITY) / (1 + SIMILARITY) * total + SHINGLE
    inside = np.abs(a - b) <= band
    places = b[inside][np.argsort(a[inside])]
    if (np.diff(places) > 0).all():
        common = len(places)
    else:
        tails: list[int] = []
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        common = len(tails)
    return common / (total - common)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            digests, elements, sizes = [], [], []
            for text in batch.column(1):
                found = words(text.as_py())
                elements.append(sketch(shingles(found)).view(np.int64) if found else np.empty(0, np.int64))
                digests.append(xxhash.xxh3_128_digest(b" ".join(found)) if found else None)
                sizes.append(len(found))
            yield pa.record_batch(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(elements, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
                ["id", "digest", "elements", "size"],
            )


def shared_shingles(sequences: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each sequence of ``left`` has in common with each of
    ``right``, both given by their places in ``sequences``."""
    owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    _, column, count = np.unique(np.concatenate(sequences), return_inverse=True, return_counts=True)
    owner, column = owner[count[column] > 1], (np.cumsum(count > 1) - 1)[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sequences), column[high - 1] - start + 1), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        shared += holds[left] @ holds[right].T
    return shared


def similar_pairs(sequences: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar sequences, one of ``left`` and one of ``right``,
    without those that earlier pairs already connect."""
    sizes = np.array([len(s) for s in sequences])
    shared = shared_shingles(sequences, left, right)
    # An alignment holds shared shingles only, so their number bounds the similarity.
    likely = shared >= SIMILARITY * (sizes[left][:, None] + sizes[right] - shared) - 0.01
    if np.array_equal(left, right):
        likely = np.triu(likely, 1)
    group, pairs = np.arange(len(sequences)), []
    for a, row in zip(left, likely):
        others = right[row]
        others = others[group[others] != group[a]]
        while len(others):
            b, others = others[0], others[1:]
            if alignment(sequences[a], sequences[b]) >= SIMILARITY:
                pairs.append((int(a), int(b)))
                group[group == group[b]] = group[a]
                others = others[group[others] != group[a]]
    return pairs


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of one group or of two of its blocks.  Rows are
    sorted by group and blocks."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    with np.errstate(over="ignore"):
        for (_, low, high), members in groupby(rows, itemgetter(0, 1, 2)):
            ids, blocks, sequences = [], [], []
            for _, _, _, block, doc, text in members:
                ids.append(doc)
                blocks.append(block)
                sequences.append(shingles(words(text)))
            left, right = (np.flatnonzero(np.array(blocks) == side) for side in (low, high))
            pairs = similar_pairs(sequences, left, right)
            if pairs:
                yield pa.record_batch([pa.array([ids[p[side]] for p in pairs], pa.int64()) for side in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, class_id and kept, one row per document.

    Documents linked by similarities of SIMILARITY or more, directly or over
    others, form a class named by its smallest doc_id, the document kept.
    Texts with the same words (case and punctuation aside) count as copies
    and are compared once.  A null text, or one without words, is a class of
    its own.  ``doc_id`` is an integer; of rows that share it, equal texts
    give equal rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    found = stored(docs.mapInArrow(_sketches, "id long, digest binary, elements array<long>, size long"), "sketches")
    copies = stored(found.filter("digest is not null").groupBy("digest").agg(F.min("id").alias("first")), "copies")
    first = stored(
        found.join(copies, (found["digest"] == copies["digest"]) & (found["id"] == copies["first"])).select("id", "elements", "size").distinct(),
        "firsts",
    )
    members = first.select("id", "size", F.explode("elements").alias("element"))
    # Similar documents agree in several elements; of groups with the same members one is enough.
    same = ["n", "lowest", "shingles", "ids"]
    blocks = F.ceil(F.greatest(F.col("n") / CROWDED, F.col("shingles") / CROWDED_SHINGLES)).cast("int")
    groups = stored(
        members.groupBy("element")
        .agg(F.count("*").alias("n"), F.min("id").alias("lowest"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("id")).alias("ids"))
        .filter("n > 1")
        .groupBy(*same)
        .agg(F.min("element").alias("element"))
        .select("element", F.least(blocks, F.col("n").cast("int")).alias("blocks")),
        "groups",
    )
    grouped = stored(members.join(groups, "element").select("id", "element", "blocks"), "grouped")
    # A merge join at every size: the table of wanted ids grows with the collection.
    texts = docs.join(grouped.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    unit = ["element", "low", "high"]
    units = (
        grouped.join(texts, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("element", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "text")
    )
    links = units.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(_links, "a long, b long")
    classes = stored(connected_components(links), "classes")
    named = found.select("id", "digest").join(copies, "digest", "left").join(classes, F.col("first") == F.col("node"), "left")
    class_id = F.coalesce("component", "first", "id")
    return named.select(F.col("id").alias("doc_id"), class_id.alias("class_id"), (F.col("id") == class_id).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
