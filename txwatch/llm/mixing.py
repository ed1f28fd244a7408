"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
number of passes.  A delivery's virtual finish time is the number of words
its source has delivered by its end, divided by the source's weight.  All
deliveries are sorted by finish time, which keeps the sources at their weights
at every point of the mix, and the mix ends where the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm.storage import read, stored

WORDS = r"[^\x20\x09-\x0D]+"
PASSES = 3
#: Each source's queue is summed in so many parts, so that a source of any size spreads over the cluster.
PARTS = 1024
#: Documents longer than this share of the mix are delivered in pieces of that length, so that no source misses its target
#: by more than about a piece.
PIECES = 100_000


def source_targets(sizes: DataFrame, budget: float = 1.0, passes: int = PASSES) -> DataFrame:
    """Per source (columns source, source_size, weight) its target: the words
    it gives to a mix of ``budget`` times all words.

    Sources get words in proportion to their weights until one has been
    repeated ``passes`` times; the others share the rest by weight.  Sorting
    sources by the virtual time at which they run dry gives the time at which
    the budget is spent: the earliest at which delivered words reach it.
    The input has one row per source.
    """
    capacity = F.col("source_size") * passes
    by_dry = Window.orderBy("dry", "source")
    drained = F.coalesce(F.sum(capacity).over(by_dry.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    active = F.sum("weight").over(by_dry.rowsBetween(0, Window.unboundedFollowing))
    timed = (
        sizes.withColumn("dry", capacity / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(Window.partitionBy()) * budget)
        .withColumn("spent", (F.col("words") - drained) / active)
        # Supposing too few or too many dry sources gives too early a time, so the latest one holds.
        .withColumn("end", F.max("spent").over(Window.partitionBy()))
    )
    target = F.least(F.col("weight") * F.col("end"), capacity.cast("double"))
    return timed.select("source", "source_size", "weight", target.alias("target"))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def delivered_words(queued: DataFrame, budget: float, passes: int) -> DataFrame:
    """How many words each source has delivered when the budget is spent
    (columns of, delivered), by sorting all deliveries.

    ``queued`` has a row per document: of (its source), weight, source_size,
    start (words before it in its queue), size and piece.  Deliveries are dealt
    out by ranges of their finish time; the ranges before it give a range its
    offset, so that no task holds more than a range.  Deliveries that finish
    at the same time come in together or not at all.
    """
    pieces = queued.filter("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))).withColumn(
        "nth", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("size") / F.col("piece"))))
    )
    end = F.least("size", F.col("nth") * F.col("piece"))
    at = F.col("pass") * F.col("source_size") + F.col("start") + end
    deliveries = pieces.select("of", at.alias("at"), (end - (F.col("nth") - 1) * F.col("piece")).alias("words"), (at / F.col("weight")).alias("finish"))
    ranged = stored(deliveries.repartitionByRange("finish").withColumn("range", F.spark_partition_id()), "mix-deliveries")
    # One row per range.
    sums = ranged.groupBy("range").agg(F.sum("words").alias("in_range"))
    earlier = F.sum("in_range").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    limit = F.round(F.sum("in_range").over(Window.partitionBy()) / passes * budget)
    begun = sums.select("range", F.coalesce(earlier, F.lit(0)).alias("before"), limit.alias("limit")).filter("before < limit")
    total = F.col("before") + F.sum("words").over(Window.partitionBy("range").orderBy("finish"))
    inside = ranged.join(begun, "range").withColumn("total", total).filter("total <= limit")
    return inside.groupBy("of").agg(F.max("at").alias("delivered"))


def sized_documents(docs: DataFrame, key: str, seed: int) -> DataFrame:
    """``docs`` (column document) with what decides their place in the queue of
    their source: size, order and part.  ``key`` stands in doc_id."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = docs.select(
        F.col(key).alias("doc_id"), "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("order"), F.struct("*").alias("document")
    )
    return rows.withColumn("part", F.pmod(F.shiftrightunsigned("order", 40), F.lit(PARTS)).cast("int"))


def queue_offsets(sized: DataFrame, weigh, budget: float, passes: int) -> DataFrame:
    """One row per source and part of its queue: the words before that part,
    and the source's size, weight, target and length of pieces."""
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    targets = source_targets(weigh(parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))), budget, passes)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    piece = F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy()) * budget / PIECES))
    offsets = (
        parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
        .join(targets.withColumn("piece", piece).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("part").alias("of_part"), "before", "source_size", "weight", "target", "piece")
    )
    return stored(offsets, "mix-offsets")


def queued_documents(sized: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add to each document start, the words before it in its source's queue, and the figures of its source."""
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (
        placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .withColumn("start", F.col("before") + F.col("within"))
        .drop("source", "part", "order", "of_part", "before", "within")
    )


def taken_words(queued: DataFrame, reached: DataFrame, passes: int) -> DataFrame:
    """Add taken, finish and lap to each document, given how far the mix gets in every queue."""
    delivered = F.coalesce("delivered", F.lit(0))
    taken = sum(
        F.greatest(F.lit(0), F.least(F.col("size"), delivered - F.col("source_size") * k - F.col("start"))) for k in range(passes)
    )
    first = (F.col("start") + F.col("size")) / F.col("weight")
    rows = queued.join(reached.withColumnRenamed("of", "source"), F.col("of").eqNullSafe(F.col("source")), "left").withColumn("taken", taken)
    return rows.withColumn("finish", F.when(F.col("taken") > 0, first)).withColumn("lap", F.col("source_size") / F.col("weight"))


def mix_sources(
    docs: DataFrame, weigh=cyclic_weights, budget: float = 1.0, passes: int = PASSES, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """The share of every document in a mix of the sources.

    Needs doc_id, text and source; returns doc_id, size (words), source_size,
    target (of the source), taken (words the mix takes, repeats counted),
    finish (virtual time at which the document is first delivered; null if it
    never is) and lap (the time from one delivery to the next), in no order.

    ``weigh`` adds the column weight to the table of sources.  A document
    that its source is delivering when the budget is spent may be taken in part.  A null text has
    no words; null is a source like any other.  The order is a hash of doc_id
    and the seed, so a rerun gives the same mix; rows with equal doc_id are
    delivered one after the other.  Another ``key`` may name the rows; its
    values then stand in doc_id.
    """
    sized = stored(sized_documents(docs, key, seed).drop("document"), "mix-sizes")
    queued = stored(queued_documents(sized, queue_offsets(sized, weigh, budget, passes)), "mix-queues")
    # One row per source.
    reached = stored(delivered_words(queued, budget, passes), "mix-reached")
    return taken_words(queued, reached, passes).select("doc_id", "size", "source_size", "target", "taken", "finish", "lap")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix as large as the collection takes."""
    return mix_sources(read(spark, data_dir, "documents")).drop("finish", "lap")


def draw_mix(docs: DataFrame, weigh=cyclic_weights, budget: float = 1.0, passes: int = PASSES, seed: int = 0) -> DataFrame:
    """The mixed collection itself: the rows of ``docs``, each as often as
    the mix takes it, sorted by virtual finish time.

    Documents stay whole: the one at which a source reaches its target comes
    in if at least half of it is taken.  Documents without words are left out.
    Every row counts, whether its doc_id is null, repeated or neither.

    ``docs`` is read twice: for the sizes, which tell how far the mix gets in
    every queue, and for the documents, which are queued whole.  So no copy of the
    texts is stored to join them with their places.
    """
    # The number only decides between rows with equal doc_id.
    documents = sized_documents(docs.withColumn("_row", F.monotonically_increasing_id()), "_row", seed)
    sized = stored(documents.drop("document"), "mix-sizes")
    offsets = queue_offsets(sized, weigh, budget, passes)
    reached = stored(delivered_words(stored(queued_documents(sized, offsets), "mix-queues"), budget, passes), "mix-reached")
    times = F.floor((F.col("taken") + F.col("size") / 2) / F.col("size")).cast("int")
    drawn = taken_words(queued_documents(documents, offsets), reached, passes).filter("taken > 0").withColumn("times", times).filter("times > 0")
    repeated = drawn.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    ordered = repeated.select((F.col("finish") + F.col("pass") * F.col("lap")).alias("at"), "doc_id", "document")
    return ordered.orderBy("at", "document.doc_id", "doc_id").select(*[F.col("document")[c].alias(c) for c in docs.columns])
