"""Benchmark passages in training documents, found with a positional index.

Every document word that some benchmark text uses gets a posting (word,
document, position) in an index on shared storage.  A benchmark text is sought
as windows of consecutive words.  The index gives the number of postings of
each word; the lists of a window's rarest words are shifted by the words'
places in the window, so that lists of a true occurrence meet in one start
position.  Starts where they meet are compared word by word with the document:
what is equal is a phrase match.  Starts that only come close to each other are
proximity matches: the rare words stand nearly as in the window, with other
words between them.

Everything is a Spark expression, so words stay inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.storage import read, stored

WINDOW = 10
#: Posting lists that are intersected before words are compared.
LISTS = 2
#: How far apart, in words, the shifted lists of a proximity match may start.
SLACK = 8
SEPARATOR = r"[^0-9A-Za-z\x80-\x{10FFFF}]+"
#: Takes the place of a word at the end of a document; its position is the document's length.
END = ""


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters stay."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_array(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and any characters
    beyond ASCII.  Empty for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATOR), "")


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The different windows of the benchmark texts: phrase (array of words),
    item_ids that have it and a number.  A text of fewer words is one window,
    one without words has none; an item without an id is left out."""
    texts = items.filter("item_id is not null").select("item_id", word_array(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    phrases = texts.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), size).alias("phrase"))
    distinct = phrases.groupBy("phrase").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return stored(distinct.withColumn("window", F.monotonically_increasing_id()), "benchmark-windows")


def positional_index(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Postings (term, doc, position) of all words that windows use, and one
    of END for every document.  ``docs`` has doc and text."""
    terms = windows.select(F.explode("phrase").alias("term")).distinct()
    terms = stored(terms.unionByName(terms.sparkSession.createDataFrame([(END,)], "term string")), "benchmark-terms")
    words = docs.select("doc", F.posexplode(F.array_append(word_array(F.col("text")), END)).alias("position", "term"))
    return stored(words.join(terms, "term").select("term", "doc", "position"), "postings")


def rarest_terms(windows: DataFrame, index: DataFrame, lists: int = LISTS) -> DataFrame:
    """Per window the ``lists`` places with the rarest words: rank (from 0),
    term, place and window.  A shorter window repeats its last one.  Windows with
    a word that no document has are left out."""
    counts = stored(index.groupBy("term").agg(F.count("*").alias("postings")), "posting-counts")
    places = windows.select("window", F.posexplode("phrase").alias("place", "term")).join(counts, "term", "left")
    by_rarity = F.array_sort(F.collect_list(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "place", "term")))
    ranked = places.groupBy("window").agg(by_rarity.alias("ranked")).filter(F.col("ranked")[0]["postings"] > 0)
    first = F.transform(F.sequence(F.lit(1), F.lit(lists)), lambda k: F.element_at("ranked", F.least(k, F.size("ranked"))))
    return stored(ranked.select("window", F.posexplode(first).alias("rank", "of")).select("rank", "of.term", "of.place", "window"), "rarest-terms")


def places_to_compare(index: DataFrame, lists: DataFrame, slack: int = SLACK) -> DataFrame:
    """Where the shifted lists of a window meet: doc, window and start, as its
    rarest word gives it.

    Positions are compared by cells of ``slack`` words.  The rarest word's
    postings enter the two cells next to their own as well, so lists that are up
    to ``slack`` apart always share one.
    """
    start = F.col("position") - F.col("place")
    shifted = lambda rank: index.join(lists.filter(F.col("rank") == rank), "term").select(
        "doc", "window", start.alias("start"), F.floor(start / slack).alias("cell")
    )
    met = shifted(0)
    for rank in range(1, LISTS):
        beside = met.withColumn("cell", F.explode(F.array(F.col("cell") - 1, "cell", F.col("cell") + 1)))
        met = beside.join(shifted(rank), ["doc", "window", "cell"], "left_semi").withColumn("cell", F.floor(F.col("start") / slack))
    return met.select("doc", "window", "start")


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Where windows of benchmark texts occur in documents.

    ``docs`` has doc (any unique key) and text, ``items`` has item_id and text.
    Returns a row per row of ``docs``: doc, n_words, phrases (start, end and
    item_ids of each exact match, ordered, in words from 0, end exclusive) and
    near (the same for proximity matches: the rarest words stand within
    ``slack`` words of their places, and so do 80 % of all words).  A null text
    has no words.  Rows with equal doc must have equal text.
    """
    windows = benchmark_windows(items, size)
    index = positional_index(docs, windows)
    met = places_to_compare(index, rarest_terms(windows, index), slack)
    candidates = stored(
        met.join(windows, "window")
        .groupBy("doc").agg(F.collect_set(F.struct("start", "phrase", "item_ids")).alias("candidates")),
        "contamination-candidates",
    )
    span = lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["phrase"])).alias("end"), c["item_ids"].alias("item_ids"))

    def exact(words: Column, c: Column) -> Column:
        return (c["start"] >= 0) & (F.slice(words, F.greatest(c["start"], F.lit(0)) + 1, F.size(c["phrase"])) == c["phrase"])

    def close(words: Column, c: Column) -> Column:
        first = F.greatest(c["start"] - slack, F.lit(0))
        around = F.slice(words, first + 1, c["start"] + F.size(c["phrase"]) + slack - first)
        wanted = F.array_distinct(c["phrase"])
        return ~exact(words, c) & (F.size(F.array_intersect(around, wanted)) >= 0.8 * F.size(wanted))

    def kept(words: Column) -> Column:
        matches = lambda test: F.array_sort(F.transform(F.filter("candidates", lambda c: test(words, c)), span))
        return F.struct(matches(exact).alias("phrases"), matches(close).alias("near"))

    # As an argument of the inner function the words are found once, not for each candidate.
    compared = F.transform(F.array(word_array(F.col("text"))), kept)[0]
    found = docs.join(candidates, "doc").select("doc", compared.alias("found")).dropDuplicates(["doc"])
    lengths = index.filter(F.col("term") == END).select("doc", F.col("position").cast("long").alias("n_words"))
    found = stored(found.select("doc", "found.*"), "passages")
    return lengths.join(found, "doc", "left")


def covered_words(spans: Column) -> Column:
    """How many words lie in any of the ``spans``, which are sorted by start."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words"))

    def step(state: Column, s: Column) -> Column:
        new = F.greatest(s["end"] - F.greatest(s["start"], state["reach"]), F.lit(0))
        return F.struct(F.greatest(state["reach"], s["end"]).alias("reach"), (state["words"] + new).alias("words"))

    return F.coalesce(F.aggregate(spans, start, step, lambda s: s["words"]), F.lit(0).cast("long"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document (columns doc_id, text) how much of it benchmark texts
    cover: n_words, n_hit (words inside a match), n_items, items_sha256 (of
    the sorted item ids), contaminated, and n_near, the number of items that
    only have proximity matches.

    Repeated rows stay repeated; a null doc_id is a key like any other.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    found = find_passages(keyed, items)
    ids = lambda spans: F.array_distinct(F.flatten(F.transform(F.coalesce(spans, F.array()), lambda s: s["item_ids"])))
    exact, near = ids(F.col("phrases")), ids(F.col("near"))
    return found.select(
        "doc.doc_id",
        "n_words",
        covered_words(F.col("phrases")).alias("n_hit"),
        F.size(exact).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(exact.cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.coalesce(F.size("phrases"), F.lit(0)) > 0).alias("contaminated"),
        F.size(F.array_except(near, exact)).cast("long").alias("n_near"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
