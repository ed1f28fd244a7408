"""From raw documents to token ids, in stages.

``run(spark, data_dir)`` takes the table documents through STAGES.  Each stage
works on all that the one before has kept; its result is written to shared
storage and read again.  All stages but the last return the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm import bpe, duplicates, language, mixing, secrets
from txwatch.llm.storage import numbered, read, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null, empty, without
    letters, or equally close to two languages."""
    judged = language.identify_language(docs, language.learn_languages(docs))
    return judged.filter(~F.col("undecided")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, repeated rows
    included.  Documents without an id are compared like others."""
    rows = numbered(docs)
    kept = duplicates.near_duplicates(rows, "_row").filter("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw a collection of the same size in which sources have their target
    shares; documents may repeat."""
    return mixing.draw_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids, with a digest of the text they decode to for readers to
    check against."""
    tokenizer = bpe.default_tokenizer()
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "source", "text"), tokenizer), tokenizer)
    return coded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_credentials),
    ("source mixing", mix_by_weight),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
