"""Language identification by compression.

For each language a piece of its text serves as a zstandard dictionary.  A
text is compressed with every dictionary; the language whose dictionary gives
the smallest result has the most in common with it.  Where the smallest and
the next result are nearly equal, the text is rejected as undecided.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.storage import read

UNDECIDED = "und"
#: Texts per language that make up its dictionary, and characters taken from each.
SAMPLE_TEXTS = 160
SAMPLE_CHARS = 600
#: Texts are compressed in blocks of so many bytes, each from the dictionary alone, so that a long text is judged by
#: the language throughout and not by its own repetitions.
BLOCK = 8192
#: Fast matching that still finds matches of four bytes, as words are short.
SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=18, chain_log=16, hash_log=16, search_log=4, min_match=4, target_length=16, strategy=zstandard.STRATEGY_GREEDY
)
#: The end of the dictionary that stands before each block: zstandard stores what hardly shrinks as it is, and with
#: this part to shrink even a text of a few words is really compressed.
LEAD_IN = 256
#: Least lead of the best language over the second, as a share of the compressed size.
LEAST_LEAD = 0.0005

LETTERS = re.compile(r"[^\W\d_]+")


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """A dictionary for every non-null value of ``lang``.

    Reads at most about ``texts`` texts per language (times two, by chance of
    the hash), ``chars`` characters from the middle of each.  The choice
    depends on a hash of the text only, so equal input gives equal results.
    Copies of a text count once, and every language with text has a dictionary.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    scale = 1 << 30
    place = F.pmod(F.xxhash64("text"), F.lit(scale))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"), F.min(place).alias("least")).collect()
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(scale, max(scale * texts // r["n"], r["least"]) + 1))))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - chars) / 2).cast("int"))
    chosen = rows.filter(place < share[F.col("lang")]).select(
        "lang", F.substring("text", middle, F.lit(chars)).alias("piece")
    )
    pieces: dict[str, set[str]] = {r["lang"]: set() for r in counts}
    for r in chosen.distinct().collect():
        pieces[r["lang"]].add(r["piece"])
    return {k: "\n".join(sorted(v)[: 2 * texts]).lower().encode() for k, v in sorted(pieces.items()) if v}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, bytes, zstandard.ZstdCompressor]]:
    out = []
    for name, content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=SETTINGS)
        out.append((name, content[-LEAD_IN:], zstandard.ZstdCompressor(dict_data=dictionary, compression_params=SETTINGS)))
    return out


def judge(text: str | None, compressors: list, least_lead: float = LEAST_LEAD) -> tuple[str, float, bool]:
    """Language, score and whether the lead was too small to decide."""
    if not text or not compressors or not any(c.isalpha() for m in LETTERS.finditer(text) for c in m[0]):
        return UNDECIDED, 0.0, True
    data = text.lower().encode()
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = [(sum(len(c.compress(lead + b)) for b in blocks), name) for name, lead, c in compressors]
    best, name = min(sizes)
    # By size alone a byte less is 256 times as likely; counted as twice, as compressors are not that exact.
    score = 1 / sum(2.0 ** max(best - s, -60) for s, _ in sizes)
    second = min((s for s, n in sizes if n != name), default=2 * best)
    return name, score, second - best <= least_lead * best


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", least_lead: float = LEAST_LEAD
) -> DataFrame:
    """Add lang_pred, score (0 to 1) and undecided (boolean).

    ``lang_pred`` is the best language even where ``undecided`` is true; a
    null or empty text, or one without letters, gives ``und`` and 0.  Of
    equally good languages the first by name is taken, undecided.  Columns of
    these names are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))

    @F.pandas_udf("lang_pred string, score double, undecided boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        tools = _compressors(known.value)
        return pd.DataFrame([judge(t, tools, least_lead) for t in texts], columns=["lang_pred", "score", "undecided"])

    found = docs.withColumn("_language", judged(F.col(text)))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score", "undecided")}).drop("_language")


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a document belongs to the fold that training leaves out."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read(spark, data_dir, "documents")
    dictionaries = learn_languages(docs.filter(~held_out("doc_id", 5, 0)))
    return identify_language(docs.select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out")), dictionaries).drop("text")
