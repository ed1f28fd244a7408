"""Finding credentials in texts and masking them.

Three patterns find what is written like a credential: an assignment to a
telling name, an access key id, a long hexadecimal string.  A fourth search
finds random-looking strings: over each long run of key characters, less what is
found or allowed already, slides a window whose Shannon entropy is kept up to date from character counts, and a
run is reported if some window exceeds the limit of its character class.

Everything is a Spark expression, so the scan runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.storage import read

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and the shortest accepted length of the group that follows, by order of report.
PATTERNS = (
    ("assign", ASSIGNMENT, 3, 6),
    ("access", r"AKIA[A-Z0-9]+", 2, 20),
    ("hex", r"[0-9a-f]+", 2, 24),
)
#: Runs that could hold a key: 20 characters or more, at least one a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
#: Bits per character above which a window looks random, by character class; the first class that fits holds.
ENTROPY_LIMITS = (("[0-9]+", 3.1), ("[0-9a-f]+|[0-9A-F]+", 3.2), ("[A-Z0-9]+|[a-z0-9]+", 3.5), (".*", 3.8))
#: Strings that look random and are none: placeholders, runs of the alphabet, UUIDs.
ALLOWED = (
    "(?i)example|sample|placeholder|changeme|0123456789|abcdefgh|xxxxxxxx"
    "|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
)
WINDOW = 20


def _places(text: Column, kind: str, rank: int, pattern: str, group: int, least: int, guard: str) -> Column:
    """Spans of the pattern's leftmost non-overlapping matches whose
    ``group`` has at least ``least`` characters.

    Spark gives matched strings but not their places; capturing the text
    before each match as well turns lengths into places.
    """
    full = F.lit(rf"\G(?s)(.*?)({pattern})")  # from the last match on only, so that the rest is searched once
    found = F.arrays_zip(
        F.regexp_extract_all(text, full, F.lit(1)).alias("skipped"),
        F.regexp_extract_all(text, full, F.lit(2)).alias("match"),
        F.regexp_extract_all(text, full, F.lit(group)).alias("body"),
    )
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,rank:int,end:int,kind:string,body:string>>))")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["skipped"])
        end = start + F.char_length(x["match"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["body"].alias("body")
        )
        kept = F.when(F.char_length(x["body"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.when(text.rlike(guard), F.aggregate(found, empty, add, lambda s: s["spans"])).otherwise(empty["spans"])


def window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any
    ``window`` neighbouring ASCII characters.

    The state holds the count of each character and the sum of c*log2(c);
    a step adds the entering character and takes off the leaving one.  Both come
    from arrays that are made once, so the cost follows the length.
    """
    weight = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)
    codes = F.transform(F.split(candidate, ""), F.ascii)
    # Before the window is full nothing leaves it.
    leaving = F.concat(F.array_repeat(F.lit(-1), window), codes)
    steps = F.slice(F.arrays_zip(codes.alias("enters"), leaving.alias("leaves")), 1, F.char_length(candidate))

    def step(state: Column, x: Column) -> Column:
        enters, leaves, counts, seen = x["enters"], x["leaves"], state["counts"], state["seen"] + 1
        gains, loses = F.element_at(counts, enters + 1), F.element_at(counts, F.greatest(leaves, F.lit(0)) + 1)
        changed = F.transform(
            counts, lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int")
        )
        total = state["total"] + F.when(
            enters != leaves,
            weight(gains + 1) - weight(gains) + F.when(leaves >= 0, weight(loses - 1) - weight(loses)).otherwise(0.0),
        ).otherwise(0.0)
        entropy = F.log2(F.lit(float(window))) - total / window
        best = F.when(seen >= window, F.greatest(state["best"], entropy)).otherwise(state["best"])
        return F.struct(changed.alias("counts"), total.alias("total"), best.alias("best"), seen.alias("seen"))

    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("seen")
    )
    return F.aggregate(steps, start, step, lambda s: s["best"])


def _replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``by(new, length)`` in place of each of ``spans``, which are
    sorted by start.  A span that overlaps earlier ones is not ``new``, and only
    its rest counts.  Parts are joined at the end, so the text is copied once."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        first, end = F.greatest(state["at"], s["start"]), F.greatest(state["at"], s["end"])
        before = F.substring(text, state["at"] + 1, first - state["at"])
        return F.struct(end.alias("at"), F.array_append(F.array_append(state["parts"], before), by(s["start"] >= state["at"], end - first)).alias("parts"))

    rest = lambda s: F.substring(text, s["at"] + 1, F.char_length(text))
    return F.aggregate(spans, start, step, lambda s: F.array_join(F.array_append(s["parts"], rest(s)), ""))


def find_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets", allowed: str = ALLOWED) -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind), ordered by start, in
    code points with an exclusive end.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; random runs are
    sought in what other kinds and the pattern ``allowed`` leave.  A null or empty text gives an empty array.  A
    column already called ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    guards = (ASSIGNMENT, "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}")
    known = F.concat(*(_places(body, k, i, p, g, n, guard) for i, ((k, p, g, n), guard) in enumerate(zip(PATTERNS, guards))))
    covered = F.array_sort(F.concat("_known", _places(body, "allowed", len(PATTERNS), allowed, 2, 1, allowed)))
    rest = F.when(body.rlike(CANDIDATE), _replaced(body, covered, lambda new, length: F.repeat(F.lit(" "), length))).otherwise(F.lit(""))
    runs = _places(F.col("_rest"), "random", len(PATTERNS), CANDIDATE, 2, WINDOW, CANDIDATE)

    def limit(run: Column) -> Column:
        chosen = F.lit(None)
        for characters, bits in reversed(ENTROPY_LIMITS):
            chosen = F.when(run.rlike(f"^(?:{characters})$"), F.lit(bits)).otherwise(chosen)
        return chosen

    def is_secret(run: Column) -> Column:
        return window_entropy(run["body"]) > limit(run["body"])

    found = docs.withColumn("_known", known).withColumn("_rest", rest).withColumn("_runs", runs)
    spans = F.array_sort(F.concat("_known", F.filter("_runs", is_secret)))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.withColumn(secrets, named).drop("_known", "_rest", "_runs")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping secrets
    become one mask.  Texts without secrets stay as they are, null included."""
    found = find_secrets(docs, text, "_secrets")
    masked = _replaced(F.col(text), F.col("_secrets"), lambda new, length: F.when(new, mask).otherwise(""))
    return found.withColumn(text, F.when(F.size("_secrets") > 0, masked).otherwise(F.col(text))).drop("_secrets")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each pattern, the SHA-256 of
    their places and the places of all secrets."""
    found = find_secrets(docs.select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(of(kind) for kind, *_ in PATTERNS),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of the secrets in every document."""
    return secret_digests(read(spark, data_dir, "documents"))
