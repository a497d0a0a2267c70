"""Secrets in text: patterns of known kinds, and random strings told from ordinary ones by Markov models.

Everything runs as DataFrame expressions. Two models of neighbouring
characters are counted, one from random strings (those that the patterns found
and digests in Base64) and one from ordinary identifiers. A long string that mixes letters and digits is a secret
of kind ``random`` when the first model explains it clearly better.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

ASSIGN = "((?i:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
#: Name, pattern, the group whose length counts, and its smallest length.
KINDS = (("assign", ASSIGN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24), ("random", "[A-Za-z0-9+/_-]{16,}", 0, 16))
BASE_KINDS = 3
ORDINARY = "[A-Za-z_-]{4,}"
#: Characters that the models tell apart; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
SIDE = len(ALPHABET) + 1
SPANS = "array<struct<start: bigint, kind: int, end: bigint, string: string>>"


def _spans(text: Column, kind: int) -> Column:
    """Leftmost matches of a kind that do not overlap, with their places in characters.

    Matches and the pieces between them alternate, so their lengths give the
    places. Too short ones are dropped after matching.
    """
    _, pattern, group, least = KINDS[kind]
    none = F.array().cast(SPANS)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("found"), value.alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("string"))
        new = F.when(F.length(piece["value"]) >= least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], new.cast(SPANS)).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda state: state["spans"])).otherwise(none)


def _pair(string: Column, i: Column) -> Column:
    """Number of the pair of characters at ``i`` and ``i + 1``."""
    place = lambda at: F.instr(F.lit(ALPHABET), F.substring(string, at, F.lit(1)))
    return place(i) * SIDE + place(i + 1)


def _pair_counts(strings: DataFrame) -> list[float]:
    """How often each pair of characters occurs in a column ``string``, plus a little."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: _pair(F.col("string"), i))
    counted = strings.where(F.length("string") > 1).select(F.explode(pairs).alias("pair")).groupBy("pair").count()
    counts = [0.05] * SIDE**2
    for pair, n in counted.collect():  # at most one row for each pair of the alphabet
        counts[pair] += n
    return counts


def character_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log of how much likelier each character follows another in ``random`` strings than in ``ordinary`` ones."""
    models = []
    for strings in (random, ordinary):
        counts = _pair_counts(strings)
        rows = [sum(counts[i * SIDE : (i + 1) * SIDE]) for i in range(SIDE)]
        alone = [sum(counts[i::SIDE]) / sum(rows) for i in range(SIDE)]
        # Pairs that are rare after a character fall back on how common the second one is.
        models.append([(n + SIDE * alone[pair % SIDE]) / (rows[pair // SIDE] + SIDE) for pair, n in enumerate(counts)])
    return [math.log(a / b) for a, b in zip(*models)]


def find_secrets(docs: DataFrame, sample_docs: int = 1000, least_ratio: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (start, kind, end, string) in order.

    ``kind`` is a place in :data:`KINDS`, and ends are exclusive. The models
    are fitted on all strings that the patterns found and on the identifiers
    of about ``sample_docs`` documents; every text is scanned whole. ``least_ratio`` is the log-likelihood ratio per character
    from which a string is random. Random strings that overlap a pattern's
    match are part of it. A null text counts as empty and has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = stored(
        docs.select(
            "doc_id",
            F.concat(*[_spans(text, kind) for kind in range(BASE_KINDS)]).alias("base"),
            F.filter(_spans(text, BASE_KINDS), lambda s: s["string"].rlike("[0-9]") & s["string"].rlike("[A-Za-z]")).alias("long"),
        ),
        "secrets",
    )
    random = scanned.select(F.explode("base.string").alias("string")).where("length(string) >= 16 and string rlike '[0-9]'")
    step = scanned.count() // sample_docs + 1
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text")
    numbered = some.select(F.explode(F.sequence(F.lit(1), F.lit(16))).alias("n"), F.coalesce("text", F.lit("")).alias("text"))
    random = random.union(numbered.select(F.base64(F.unhex(F.sha2(F.concat_ws(" ", "n", "text"), 256)))))
    ordinary = some.select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("string"))
    ratios = F.from_json(F.lit(json.dumps(character_ratios(random, ordinary))), "array<double>")

    def is_random(span: Column) -> Column:
        last = F.length(span["string"]) - 1
        add = lambda total, i: total + F.get(ratios, _pair(span["string"], i))
        return F.aggregate(F.sequence(F.lit(1), last), F.lit(0.0), add) >= last * least_ratio

    apart = lambda span: ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    added = F.filter("long", lambda span: apart(span) & is_random(span))
    return scanned.select("doc_id", F.array_sort(F.concat("base", added)).alias("spans"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the pattern matches, and all places."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
