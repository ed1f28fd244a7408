"""Phrase mining by dynamic itemset counting.

Documents are dealt into shards, which are scanned in turn, over and over.
Counting starts with single words.  As soon as both parts of a longer phrase
(all but its last and all but its first word) have been seen often enough, the
phrase joins in at the next shard, whatever its length, and is counted until
every shard has been scanned with it once.  Lengths are thus counted side by side,
and most long phrases are done long before a pass per length would reach them.

What is frequent so far travels to the scans as a table of bits, whose size follows
the number of words and stays the same for all scans.  A
phrase that the bits let in by mistake is counted like any other and found to be
rare, so the bits never change a result.

Phrases are counted by two hashes of 77 bits in all.  Each count also tells one part
of the text that holds the phrase, and a last scan reads its words there only, so it
gives a row or two per phrase however long the text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm.storage import read, stored
from txwatch.sources.tables import new_run_folder

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
#: Parts of the collection; phrases can join in after each.
SHARDS = 2
#: Smallest and largest table of frequent phrases that scans carry, as powers of two: 128 KB and 32 MB.
BITS = (20, 28)
#: The ranking takes the best of so many parts of a language first.
PARTS = 64
#: Words that a scan looks at together; a longer document is taken whole.
TOGETHER = 1 << 20
#: Words of a part of the text.  A scan looks at what a part has in a shard together.
PART = 3 << 19
#: Bytes of text that are split into words together.
TEXT_TOGETHER = 1 << 20
#: Word hashes that a Python worker remembers, a power of two.
REMEMBERED = 1 << 20
#: Lower-cases A-Z and makes a line break of every sign that ends a piece, a space of a tab.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
SPACE, BREAK = 32, 10
#: Longer words are hashed one by one.
LONG_WORD = 64
#: What keeps the first 0 to 8 bytes of eight.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: All bits of a phrase hash but the three that tell its length.
LENGTH_FREE = ~np.uint64(7)


def spread(values: np.ndarray) -> np.ndarray:
    """Mix all bits of each value; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the words that stand in ``text``, taken eight bytes at a time; never 0."""
    eights = np.ndarray(len(text), "<u8", text + bytes(7), strides=(1,))
    hashes = sizes.astype(np.uint64) * MIX
    at, done = np.flatnonzero(sizes <= LONG_WORD), 0
    while len(at):
        left = sizes[at] - done
        hashes[at] = spread(hashes[at] + (eights[starts[at] + done] & FIRST_BYTES[np.minimum(left, 8)]))
        at, done = at[left > 8], done + 8
    for i in np.flatnonzero(sizes > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(text[starts[i] : starts[i] + sizes[i]])
    return np.maximum(hashes, np.uint64(1))


def together(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold up to ``most`` items, or a single larger row."""
    start = 0
    while start < len(ends) - 1:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield start, stop
        start = stop


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of every text, with a 0 after each piece.  The column vocabulary
    has the words themselves, each at its first use in a while."""
    remembered, read = np.zeros(REMEMBERED, np.uint64), 0
    for batch in batches:
        texts = batch.column("text").fill_null("")
        ends = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
        for start, stop in together(ends, TEXT_TOGETHER):
            text = "\n".join([*texts.slice(start, stop - start).to_pylist(), ""]).encode().translate(PIECE_BYTES)
            signs = np.frombuffer(text, np.uint8)
            breaks = signs == BREAK
            inside = ~breaks & (signs != SPACE)
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            starts = np.flatnonzero(first)
            sizes = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - starts
            hashes = word_hashes(text, starts, sizes)

            at = np.flatnonzero(first | breaks)
            words = np.zeros(len(at), np.uint64)
            words[first[at]] = hashes
            # Of several breaks in a row one is enough.
            kept = words != 0
            kept[1:] |= words[:-1] != 0
            rows = ends[start : stop + 1] - ends[start] + np.arange(stop - start + 1)  # each text has a break behind it
            offsets = np.append(0, np.cumsum(kept))[np.searchsorted(at, rows)].astype(np.int32)

            slots = (hashes & np.uint64(REMEMBERED - 1)).astype(np.int64)
            new = np.flatnonzero(remembered[slots] != hashes)
            remembered[slots[new]] = hashes[new]
            new = new[np.unique(hashes[new], return_index=True)[1]]
            spelled = pa.array([text[i : i + n].decode() for i, n in zip(starts[new].tolist(), sizes[new].tolist(), strict=True)], pa.string())
            vocabulary = pa.StructArray.from_arrays([pa.array(hashes[new].view(np.int64)), spelled], ["hash", "word"])
            yield pa.record_batch(
                [
                    batch.column("lang").slice(start, stop - start), batch.column("shard").slice(start, stop - start),
                    pc.add(batch.column("part").slice(start, stop - start), read // PART),
                    pa.array(np.diff(np.searchsorted(starts, rows)).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[kept].view(np.int64))),
                    # All new words stand in the first row.
                    pa.ListArray.from_arrays(pa.array([0] + [len(new)] * (stop - start), pa.int32()), vocabulary),
                ],
                ["lang", "shard", "part", "size", "words", "vocabulary"],
            )
            read += len(starts)


def hashed_words(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (lang, text) as word hashes, dealt into folders by shard."""
    shard, part = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int"), F.shiftleft(F.spark_partition_id().cast("long"), 32)
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", shard.alias("shard"), part.alias("part"))
    hashed = dealt.mapInArrow(_hashed, "lang string, shard int, part long, size long, words array<long>, vocabulary array<struct<hash: long, word: string>>")
    folder = new_run_folder(docs.sparkSession, "phrase-words")
    # Most words repeat; a larger dictionary keeps their hashes small on disk.
    hashed.write.option("parquet.dictionary.page.size", 8 << 20).partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(hashed.schema).parquet(folder)


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(59 - len(bits).bit_length())
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def one_longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * MIX + words
    return mixed ^ (mixed >> np.uint64(32))


def new_phrases(words: np.ndarray, salt: np.ndarray, frequent: np.ndarray, before: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the places and hashes of the phrases that a scan
    counts: both parts are in ``frequent``, but were not yet in ``before``,
    with which the same words were scanned last (None: never)."""
    at = np.flatnonzero(words)
    hashes = one_longer(salt[at], words[at])
    counted = np.full(len(at), before is not None)
    for length in range(1, LONGEST + 1):
        yield at[~counted], hashes[~counted]
        chosen = holds(frequent, hashes)
        at, hashes, counted = at[chosen], hashes[chosen], counted[chosen]
        if before is not None:
            counted[counted] = holds(before, hashes[counted])
        # A longer phrase needs this one and the one that starts a word later.
        longer = np.flatnonzero(at[1:] == at[:-1] + 1)
        counted = counted[longer] & counted[longer + 1]
        at = at[longer]
        hashes = one_longer(hashes[longer], words[at + length])


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, int]]:
    """Words of several documents of a part at a time, with the hash of their language
    and its place among the languages, which come next, and the part."""
    for batch in batches:
        places = np.asarray(batch.column("part"))
        for first, last in pairwise([0, *np.flatnonzero(np.diff(places)) + 1, len(places)]):
            ends = np.asarray(batch.column("words").offsets)[first : last + 1]
            for start, stop in together(ends, TOGETHER):
                docs = batch.slice(first + start, stop - start)
                lang = docs.column("lang").dictionary_encode()
                salts = np.array([xxhash.xxh64_intdigest(x.as_py()) for x in lang.dictionary], np.uint64)
                owner = np.repeat(np.asarray(lang.indices), np.diff(ends[start : stop + 1]))
                yield np.asarray(docs.column("words").flatten()).view(np.uint64), salts[owner], owner, lang.dictionary, int(places[first])


def distinct(words: np.ndarray, salts: np.ndarray, at: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The different phrases among those at the given places: a place, the hash, whose
    lowest bits tell the length, a check (16 bits of a second hash) and the count.
    Phrases that share a hash may come in several rows, each with its own check."""
    second = salts[at]
    for i in range(length):
        second = second * MIX + words[at + i]
    order = np.argsort(hashes)
    hashes, checks = (hashes & LENGTH_FREE | np.uint64(length))[order], (second >> np.uint64(48)).astype(np.uint16)[order]
    new = np.ones(len(at), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    first = np.flatnonzero(new)
    return at[order[first]], hashes[first], checks[first], np.diff(first, append=len(at))


def _counted(frequent: Broadcast, before: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count new phrases by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = before and before.value
        for words, salts, _, _, part in parts(batches):
            for length, (at, hashes) in enumerate(new_phrases(words, salts, frequent.value, known), 1):
                _, found, checks, counts = distinct(words, salts, at, hashes, length)
                yield pa.record_batch(
                    [pa.array(found.view(np.int64)), pa.array(checks.view(np.int16)), pa.array(counts.astype(np.int64)), pa.array(np.full(len(found), part))],
                    ["hash", "check", "count", "part"],
                )

    return count


def places(hashes: np.ndarray, part: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of a phrase and a part that holds it.  Every part looks for all
    phrases, so that a single bit would let in too many."""
    placed = one_longer(hashes, spread(np.asarray(part).reshape(-1).astype(np.uint64)))
    return placed, spread(placed)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for placed in places(np.asarray(batch.column("hash")).view(np.uint64), np.asarray(batch.column("part"))):
            yield pa.record_batch([pa.array(placed.view(np.int64))], ["hash"])


def _named(frequent: Broadcast, placed: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of frequent phrases, from the parts in ``placed``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, salts, owner, langs, part in parts(batches):
            for length, (at, hashes) in enumerate(new_phrases(words, salts, frequent.value, None), 1):
                chosen = holds(frequent.value, hashes)
                for here in places(hashes & LENGTH_FREE | np.uint64(length), part):
                    chosen &= holds(placed.value, here)
                at, found, checks, _ = distinct(words, salts, at[chosen], hashes[chosen], length)
                phrases = words[at[:, None] + np.arange(length)].view(np.int64).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * length), pa.array(phrases))
                yield pa.record_batch(
                    [langs.take(pa.array(owner[at])), lists, pa.array(found.view(np.int64)), pa.array(checks.view(np.int16))], ["lang", "phrase", "hash", "check"]
                )

    return name


def table_bits(words: int) -> int:
    """The size of the table of frequent phrases, as a power of two: about a bit
    for every four words, as few phrases are frequent."""
    return min(max((words // 4).bit_length(), BITS[0]), BITS[1])


def frequent_bits(phrases: DataFrame, size: int) -> np.ndarray:
    """The bits of the given phrases; ``size`` bounds what reaches the driver."""
    at = F.shiftrightunsigned("hash", 64 - size)
    slots = phrases.select(F.shiftright(at, 6).alias("slot"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - size}) & 63 as int))").alias("bit"))
    found = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[np.asarray(found["slot"])] = np.asarray(found["bits"]).view(np.uint64)
    return bits


def frequent_phrases(words: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS) -> DataFrame:
    """All phrases of up to LONGEST words that occur ``least`` times or more
    in their language: lang, phrase (word hashes) and count.

    The cyclic scans count hashes, which are small to shuffle.
    """
    context = words.sparkSession.sparkContext
    # What was frequent before each scan.  A scan counts what has joined in since its shard was scanned last.
    size = table_bits(words.agg(F.sum("size")).first()[0] or 0)
    known = [np.zeros(1 << (size - 6), np.uint64)]
    totals = None
    while len(known) <= shards or (known[-1] != known[-1 - shards]).any():
        step = len(known) - 1
        sent = [context.broadcast(known[step]), context.broadcast(known[step - shards]) if step >= shards else None]
        counts = words.filter(F.col("shard") == step % shards).select("lang", "part", "words").mapInArrow(
            _counted(*sent), "hash long, check short, count long, part long"
        ).withColumn("since", F.lit(step))
        both = counts if totals is None else totals.unionByName(counts)
        summed = both.groupBy("hash", "check").agg(F.sum("count").alias("count"), F.min("part").alias("part"), F.min("since").alias("since"))
        # Phrases that have met every shard and stayed rare are done.
        totals = stored(summed.filter((F.col("count") >= least) | (F.col("since") + shards - 1 > step)), "phrase-counts")
        frequent = totals.filter(F.col("count") >= least)
        known.append(frequent_bits(frequent.filter(F.col("hash").bitwiseAND(7) < LONGEST), size))
        for broadcast in filter(None, sent):
            broadcast.unpersist()
    return named_phrases(words, frequent, size).join(frequent.select("hash", "check", "count"), ["hash", "check"]).select("lang", "phrase", "count").distinct()


def named_phrases(words: DataFrame, frequent: DataFrame, size: int) -> DataFrame:
    """The words of the ``frequent`` phrases (hash, check and a part that holds
    them), with a few repeats and a few other phrases."""
    context = words.sparkSession.sparkContext
    placed = frequent.select("hash", "part").mapInArrow(_placed, "hash long")
    sent = [context.broadcast(frequent_bits(phrases, size)) for phrases in (frequent, placed)]
    return words.select("lang", "part", "words").mapInArrow(_named(*sent), "lang string, phrase array<long>, hash long, check short")


def scored(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add to each phrase of two words or more its weakest cut: l and r, the
    counts of both parts, and score, floor(1000 * count * n / (l * r))."""
    part = lambda name: phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("count").alias(name))
    cuts = phrases.filter(F.size("phrase") > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    cuts = cuts.withColumn("l_part", F.slice("phrase", 1, F.col("cut"))).withColumn("r_part", F.slice("phrase", F.col("cut") + 1, LONGEST))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(sizes, "lang")
    exact = lambda *names: reduce(lambda x, y: x * y, (F.col(n).cast("decimal(38,0)") for n in names))
    above, below = exact("count", "n") * F.lit(1000).cast("decimal(4,0)"), exact("l", "r")
    score = ((above - F.pmod(above, below)) / below).cast("long")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n"))
    return cuts.groupBy("lang", "phrase", "count").agg(weakest.alias("weakest")).select("lang", "phrase", "count", "weakest.*")


def without_parts(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that only occur inside a longer one.  A phrase that is
    as frequent as a longer one is also as frequent as one with a word more."""
    parts = F.array(F.struct(F.slice("phrase", 1, F.size("phrase") - 1)), F.struct(F.slice("phrase", 2, LONGEST)))
    inside = phrases.filter(F.size("phrase") > 2).select("lang", F.inline(parts).alias("phrase"), "count").distinct()
    return phrases.join(inside, ["lang", "phrase", "count"], "left_anti")


def spelled_out(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases as text instead of word hashes."""
    texts = words.select(F.inline("vocabulary"))
    placed = phrases.select("lang", "phrase", F.posexplode("phrase").alias("place", "hash"))
    texts = texts.join(placed.select("hash").distinct(), "hash", "left_semi").distinct()
    written = placed.join(texts, "hash").groupBy("lang", "phrase").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    text = F.array_join(F.transform("words", lambda w: w["word"]), " ")
    return phrases.join(written.select("lang", "phrase", text.alias("text")), ["lang", "phrase"]).drop("phrase").withColumnRenamed("text", "phrase")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST, shards: int = SHARDS) -> DataFrame:
    """The most telling phrases of two to LONGEST words per language.

    Needs lang and text.  Returns lang, rank, phrase, a (its count), l and r
    (counts of the parts at its weakest cut), n (words of the language) and score
    (how much more often the parts meet than by chance, in thousandths).  Words
    are what spaces and tabs separate; phrases do not cross punctuation or line
    ends.  Phrases that only occur inside a longer one are left out.  Equal scores
    rank by count, then by text.  A null lang is the language und; null and empty
    texts have no words; every row counts, repeated ones too.
    """
    words = hashed_words(docs, shards)
    phrases = stored(frequent_phrases(words, least, shards), "frequent-phrases")
    sizes = stored(words.groupBy("lang").agg(F.sum("size").alias("n")), "language-sizes")
    rated = stored(spelled_out(without_parts(scored(phrases, sizes)), words), "rated-phrases")
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    first = rated.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of each language in the documents."""
    return collocations(read(spark, data_dir, "documents"))
