"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest piece not
met before.  Texts that compress well together share phrases, so the overlap
of their phrase sets measures likeness.  The fingerprint keeps the smallest
phrase hash in each of a fixed number of bins.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch.llm.storage import read

BINS = 128
EMPTY = 0xFFFF


def phrases(data: bytes) -> set[bytes]:
    """The phrases of ``data``; a rest that was met before adds nothing."""
    met: set[bytes] = set()
    start = 0
    for end in range(1, len(data) + 1):
        phrase = data[start:end]
        if phrase not in met:
            met.add(phrase)
            start = end
    return met


def signature(text: str | None) -> str:
    """Per bin the smallest hash of its phrases, four hexadecimal digits each."""
    met = phrases((text or "").encode())
    hashes = np.fromiter(map(crc32, met), np.uint32, len(met))
    hashes = (hashes * np.uint32(2654435761)) ^ (hashes >> np.uint32(15))
    bins = np.full(BINS, EMPTY, np.uint16)
    np.minimum.at(bins, hashes % BINS, ((hashes >> np.uint32(7)) % EMPTY).astype(np.uint16))
    return bins.astype(">u2").tobytes().hex()


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text; null counts as empty.  Equal texts have
    equal fingerprints, on any machine."""
    return texts.map(signature, na_action=None)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated overlap of two phrase sets, 0 to 1: the share of equal bins
    among those that either fingerprint fills.  Two empty texts are alike;
    a null fingerprint is like nothing."""
    out = []
    for a, b in zip(left, right):
        if a is None or b is None:
            out.append(0.0)
            continue
        x, y = np.frombuffer(bytes.fromhex(a), ">u2"), np.frombuffer(bytes.fromhex(b), ">u2")
        filled = (x != EMPTY) | (y != EMPTY)
        out.append(float((x == y)[filled].mean()) if filled.any() else 1.0)
    return pd.Series(out, dtype="float64")


def with_next(docs: DataFrame, order: str, columns: list[str], blocks: int) -> DataFrame:
    """Add next_<column> for each column: its value in the row that follows
    by ``order``, in the last row that of the first.

    Rows are dealt into ``blocks`` ranges of equal size by quantiles of
    ``order``; each range also gets the first row of the next one, so no task
    sees more than its range.  ``order`` must be numeric and without nulls or
    repeats.
    """
    cuts = docs.select(F.percentile_approx(order, [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] or []
    bounds = np.unique(np.array(cuts, dtype="int64"))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left").astype("int32"))

    placed = docs.select(order).withColumn("_block", block_of(order)).groupBy("_block").agg(F.min(order).alias("_first"))
    firsts = sorted((r["_first"], r["_block"]) for r in placed.collect())  # one row per block
    before = {first: firsts[i - 1][1] for i, (first, _) in enumerate(firsts)}
    guest_of = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.create_map()
    guest = F.when(F.col(order).isin(*before), guest_of[F.col(order)]) if before else F.lit(None).cast("int")
    own = F.struct(F.lit(False).alias("guest"), F.col("_block").alias("block"))
    visit = F.struct(F.lit(True).alias("guest"), guest.alias("block"))
    dealt = docs.withColumn("_block", block_of(order)).withColumn("_at", F.explode(F.when(guest.isNotNull(), F.array(own, visit)).otherwise(F.array(own))))
    following = Window.partitionBy("_at.block").orderBy("_at.guest", order)
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
        .filter(~F.col("_at.guest"))
        .drop("_block", "_at")
    )


def edit_robustness(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version of it whose last quarter is
    replaced by the start of the next document, and compare the document with
    both: how far the fingerprint tells an edit from another text."""
    spread = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("fingerprint", fingerprint("text")), "doc_id", ["text", "fingerprint"], spread)
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    return (
        paired.select("doc_id", "fingerprint", "next_fingerprint", size.cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumn("edited_fingerprint", fingerprint("edited"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return edit_robustness(read(spark, data_dir, "documents"))
