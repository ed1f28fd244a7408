"""Phrase mining, decontamination and hard negatives against plain Python.

All texts and vectors below are made up for these tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from txwatch.llm import collocations, contamination, negatives

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORDS = "ba Dor fi kel Straße lu maſ né po ri su tas vun xor zip Σas".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, lang, "s", 0) for i, (t, lang) in enumerate(texts)], DOCS)


def counted_phrases(texts, least, best):
    """The collocations by counting everything."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        chosen = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q, b in chosen.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and count[q[i:j]] == b}
        rated = []
        for phrase, a in chosen.items():
            if phrase not in inner:
                parts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * sizes[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
                rated.append((-score, -a, " ".join(phrase).encode(), *parts[k]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rated)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("best", [2000, 7])
def test_collocations_equal_full_counts(spark, best):
    common = "one passage that comes back. "
    texts = [(prose(i, 60) + " " + common * (i % 3), ["en", "de", None][i % 3]) for i in range(80)]
    texts += [(None, "en"), ("", "de"), (" \t.,", "fr"), ("a a a a a a", "en"), (prose(5, 4000), "en"), (prose(5, 4000), "en")]
    docs = documents(spark, texts).withColumn("phrase", F.lit("x"))
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=12, best=best).collect())
    assert got == counted_phrases(texts, 12, best)


def test_long_words_and_signs_in_collocations(spark):
    texts = [(f"{'x' * n}é {'x' * n}ê\0 end.\r\n!\u2003{'x' * n}é\t{'x' * n}ê\0", "en") for n in (3, 7, 8, 15, 16, 63, 64, 200)] * 3
    got = sorted(tuple(r) for r in collocations.collocations(documents(spark, texts), least=3, best=100).collect())
    assert got == counted_phrases(texts, 3, 100)


def test_each_frequent_phrase_is_named_in_one_part(spark, monkeypatch):
    made = []
    monkeypatch.setattr(collocations, "named_phrases", lambda *args, name=collocations.named_phrases: made.append(name(*args)) or made[-1])
    docs = documents(spark, [(prose(i % 4, 300), "en") for i in range(64)]).repartition(16)
    words = collocations.hashed_words(docs, 2)
    phrases = collocations.frequent_phrases(words, 16).count()
    assert words.select("part").distinct().count() == 16
    # Every part has every phrase; a part's two shards are read on their own.
    assert phrases > 1000 and phrases <= made[0].count() <= 2.1 * phrases


def test_phrases_with_one_hash_are_counted_apart():
    words = np.array([5, 7, 5, 9, 7, 5], np.uint64) * collocations.MIX
    at, hashes, checks, counts = collocations.distinct(words, np.zeros(6, np.uint64), np.arange(6), np.zeros(6, np.uint64), 1)
    found = Counter()
    for place, check, count in zip(at, checks, counts, strict=True):
        found[int(words[place]), int(check)] += int(count)
    assert set(hashes) == {1} and sorted(found.values()) == [1, 2, 3]


def test_table_of_frequent_phrases_grows_with_the_text():
    sizes = [collocations.table_bits(words) for words in (0, 80_000_000, 800_000_000)]
    assert sizes[0] < sizes[1] < sizes[2] == collocations.BITS[1]


def test_collocations_of_nothing(spark):
    assert collocations.collocations(documents(spark, [("x", "en")]).limit(0)).collect() == []


def covered(texts, items, size=10):
    """Contamination by comparing every stretch of words."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - size + 1) if found else 0):
            windows[tuple(found[i : i + size])].add(item)
    out = []
    for doc, text in texts:
        found, hit, ids = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if tuple(found[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[tuple(found[i : i + n])]
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        out.append((doc, len(found), len(hit), len(ids), digest, bool(hit)))
    return sorted(out, key=repr)


def test_contamination_equals_comparing_all_words(spark):
    items = [(i, prose(100 + i, 5 + 3 * i)) for i in range(12)]
    items += [(20, "né"), (21, None), (22, "!"), (23, items[5][1]), (24, "po po po po"), (25, "Kelvin né vun")]
    texts = [(i, prose(i, 80) + " " + items[i % 12][1].upper() + " " + prose(-i, 20)) for i in range(40)]
    texts += [(100, None), (101, ""), (102, "…"), (103, "po " * 3000), (104, items[11][1]), (104, items[11][1]), (None, items[9][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("term", F.lit("x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r)[:6] for r in contamination.contamination(docs, benchmark).collect()]
    assert sorted(got, key=repr) == covered(texts, items)


def test_proximity_matches_allow_words_between(spark):
    item = "amber basil cedar dill elder fennel ginger hazel iris juniper"
    texts = [(1, item), (2, item.replace("elder", "elder or so")), (3, item.replace(" ", " and then the ")), (4, "amber " + "x " * 30 + "juniper")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = contamination.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id: (r.n_items, r.n_near) for r in found.collect()} == {1: (1, 0), 2: (0, 1), 3: (0, 0), 4: (0, 0)}


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination.contamination(docs.limit(0), items).collect() == []
    assert [r.n_hit for r in contamination.contamination(docs, items.limit(0)).collect()] == [0]


def mined(rows, anchor, positives=5, negatives_=5, share=80):
    out = []
    for a, label, vector in (r for r in rows if anchor(r[0])):
        score = lambda v: int(np.dot(np.array(vector), np.array(v)))
        others = sorted(((-score(v), i, other) for i, other, v in rows if i != a and len(v) == len(vector)))
        for high, positive, _ in [o for o in others if o[2] == label][:positives]:
            fits = [o for o in others if o[2] != label and share * -high <= 100 * -o[0] <= 100 * -high]
            out += [(a, positive, k, i, -high, -s) for k, (s, i, _) in enumerate(fits[:negatives_], 1)]
    return sorted(out)


def test_hard_negatives_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SLICE", 1)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 60, (9, 20))
    rows = [(i, int(rng.integers(4)), np.floor(centres[i % 9] + rng.normal(0, 25, 20)).tolist()) for i in range(2500)]
    rows += [(3000 + i, i % 2, rows[10][2]) for i in range(30)] + [(4000 + i, i % 2, [1.0, float(i)]) for i in range(12)] + [(5000, 3, [0.0] * 20)]
    odd = [(6000, None, [1.0]), (6001, 1, None), (6002, 1, [None] * 20), (6003, 1, [float("nan")] * 20), (6004, 1, []), (None, 1, [1.0]), rows[20]]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>").withColumn("block", F.lit("x"))
    found = negatives.hard_negatives(table, F.col("id") % 50 == 0)
    assert sorted(tuple(r) for r in found.collect()) == mined(rows, lambda i: i % 50 == 0)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert negatives.hard_negatives(empty, F.lit(True)).collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for size, bits in ((2, 4), (3, 2), (5, 2)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), -1).reshape(-1, size)
        keys = negatives.hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
