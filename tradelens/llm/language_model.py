"""Log-probability of whole documents under a recurrent language model.

Words are counted over all training documents. The recurrent model predicts
the most frequent words, the end of a text, and "another word"; which other
word follows from the counts. Counts of the 262,144 most frequent words go to
every task. All rarer words find theirs by a distributed join.

The network learns from every training document once, in rounds: every
partition trains a copy on its documents of the round, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm import gru
from tradelens.llm.cuts import text_key
from tradelens.llm.storage import stored
from tradelens.llm.textbytes import TextBlock, signed, text_blocks

FREQUENT = 1 << 18
#: Token numbers of other words and of the end; the most frequent words follow.
OTHER, END = 0, 1
FLUSH = 1 << 21
#: Tokens of texts that the network scores side by side.
TOGETHER = 1 << 21


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z as a-z, and the first word of each text."""
    starts, ends, first = block.words()
    return signed(block.hashes(block.prefix(fold=True), starts, ends)), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition with their counts, added up until there are too many different ones."""
    words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])
    for batch in batches:
        for block in text_blocks(batch.column("text"), 1 << 23):
            new, n = np.unique(_words(block)[0], return_counts=True)
            words, place = np.unique(np.concatenate([words, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(words)).astype(np.int64)
            if len(words) > FLUSH:
                yield rows()
                words, counts = words[:0], counts[:0]
    yield rows()


@dataclass
class Vocabulary:
    """The most frequent words by hash, and totals over all training documents."""

    words: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    documents: int
    n_tokens: int
    n_distinct: int

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and token number of each word; 0 and OTHER for one that is not frequent."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        rising = np.argsort(words)  # in this order the search does not jump through memory
        at = np.empty(len(words), np.int64)
        at[rising] = np.minimum(np.searchsorted(self.words, words[rising]), len(self.words) - 1)
        known = self.words[at] == words
        return self.counts[at] * known, self.tokens[at] * known

    def encode(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts with an end after each, and where each text begins."""
        return np.insert(tokens, first[1:], END), first + np.arange(len(first))

    def token_counts(self) -> np.ndarray:
        """How often each token of the network occurs in training."""
        found = np.bincount(self.tokens, self.counts, gru.CLASSES * gru.WIDTH)
        found[END] = self.documents
        found[OTHER] = self.n_tokens - found[1:].sum()
        return found


def build_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """From (word, n) over the training documents; the driver gets :data:`FREQUENT` rows at most.

    Words are taken by bands of equal magnitude, as many whole bands as fit.
    """
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    band = F.floor(F.log2("n") * 64)
    sizes = counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect()  # 4,096 bands at most
    fitting = np.flatnonzero(np.cumsum([r["count"] for r in sizes]) <= FREQUENT)
    top = counts.where(band >= sizes[fitting[-1]].band if len(fitting) else F.lit(False)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    ids = np.arange(2, len(top) + 2)
    ids[ids >= gru.CLASSES * gru.WIDTH] = OTHER
    order = np.argsort(top.word.to_numpy())
    return Vocabulary(top.word.to_numpy()[order], top.n.to_numpy()[order], ids[order], documents, totals.n + documents, totals.distinct + (documents > 0))


def _pack(model: dict) -> bytes:
    return np.concatenate([model[name].ravel() for name in gru.NAMES]).tobytes()


def _unpack(packed: bytes, like: dict) -> dict:
    parts = np.split(np.frombuffer(packed, np.float32).copy(), np.cumsum([like[name].size for name in gru.NAMES])[:-1])
    return {name: part.reshape(like[name].shape) for name, part in zip(gru.NAMES, parts)}


def _average(group: pa.Table) -> pa.Table:
    n = group.column("n").to_numpy()
    total = sum(np.frombuffer(m, np.float32) * k for m, k in zip(group.column("model").to_pylist(), n))
    return pa.table({"model": [(total / n.sum()).astype(np.float32).tobytes()], "n": [int(n.sum())]})


def train_model(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> dict:
    """Fit the network to all documents, whole texts; each is learnt in one of the ``rounds``, dealt out by its id."""
    model = gru.new_model(vocabulary.token_counts())

    def training(model: dict):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = {k: v.copy() for k, v in model.items()}, 0
            memory = {k: np.zeros_like(v) for k, v in own.items()}
            for batch in batches:
                for block in text_blocks(batch.column("text"), 1 << 21):
                    words, first = _words(block)
                    tokens, bounds = vocabulary.encode(vocabulary.look_up(words)[1], first)
                    gru.train_texts(own, memory, tokens, bounds)
                    seen += len(tokens)
            if seen:
                yield pa.RecordBatch.from_pydict({"model": [_pack(own)], "n": [seen]})

        return train

    for turn in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        copies = part.mapInArrow(training(model), "model binary, n long").withColumn("group", F.spark_partition_id() % 16)
        averaged = copies.groupBy("group").applyInArrow(_average, "model binary, n long").toArrow()  # 16 models at most
        if len(averaged):
            model = _unpack(_average(averaged).column("model")[0].as_py(), model)
    return model


def _scoring(vocabulary: Vocabulary, model: dict):
    """Scores by blocks. Words are cut and looked up in small blocks; only token numbers are gathered for the network, which is faster with many texts side by side."""

    def scored(keys: pa.RecordBatch, sums: list[list[np.ndarray]], tokens: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        bounds = np.append(0, np.cumsum(np.concatenate(sizes)))
        likelihood = gru.score_texts(model, np.concatenate(tokens), bounds) / np.log(10)
        columns = [*keys.columns, *(pa.array(np.concatenate(c)) for c in zip(*sums)), pa.array(likelihood)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "n_frequent", "n_other", "logs", "other_logs", "model"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, tokens, sizes, begin = [], [], [], 0
            for block in text_blocks(batch.column("text")):
                words, first = _words(block)
                counts, ids = vocabulary.look_up(words)
                of = np.repeat(np.arange(len(block)), np.diff(first))
                add = lambda values: np.bincount(of, values, len(block))
                logs = np.log10(counts + 1.0)
                sums.append([np.diff(first), add(counts > 0).astype(np.int64), add(ids == OTHER).astype(np.int64), add(logs), add(logs * (ids == OTHER))])
                ids, bounds = vocabulary.encode(ids.astype(np.int32), first)
                tokens.append(ids)
                sizes.append(np.diff(bounds))
                end = block.first + len(block)
                if sum(map(len, tokens)) >= TOGETHER or end == len(batch):
                    yield scored(batch.select(["doc_id", "text_key"]).slice(begin, end - begin), sums, tokens, sizes)
                    sums, tokens, sizes, begin = [], [], [], end

    return score


def _rare(vocabulary: Vocabulary):
    """Every word of a text that is not among the frequent ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, first = _words(block)
                rare = np.flatnonzero(vocabulary.look_up(words)[0] == 0)
                rows = pa.array(np.searchsorted(first, rare, "right") - 1 + block.first)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(words[rare])], ["doc_id", "text_key", "word"])

    return read


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its size, how much of it is known, and two log10 probabilities of its whole text.

    ``base_score`` is that of single words with add-one smoothing, ``score``
    that of the recurrent model. Documents for which :func:`held_out` holds
    are scored but teach nothing. The end of a text counts as a token, so an
    empty or null text has one. Without training documents every word is
    unknown.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    training = texts.where(~held_out(F.col("doc_id")))
    counts = stored(training.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    vocabulary = build_vocabulary(counts, training.select("doc_id").count())
    model = train_model(training, vocabulary)

    schema = "doc_id long, text_key long, n_words long, n_frequent long, n_other long, logs double, other_logs double, model double"
    scored = stored(texts.mapInArrow(_scoring(vocabulary, model), schema), "scores")
    rare = texts.mapInArrow(_rare(vocabulary), "doc_id long, text_key long, word long").join(counts, "word")
    rare = rare.groupBy(F.col("doc_id").alias("rare_id"), F.col("text_key").alias("rare_key")).agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    same = F.col("doc_id").eqNullSafe(F.col("rare_id")) & (F.col("text_key") == F.col("rare_key"))
    # Rows that repeat id and text share their rare words' sums.
    alike = F.count(F.lit(1)).over(Window.partitionBy("doc_id", "text_key"))
    known = scored.withColumn("alike", alike).join(rare, same, "left")
    n_rare = (F.coalesce("n_rare", F.lit(0)) / F.col("alike")).cast("long")
    rare_logs = F.coalesce("rare_logs", F.lit(0.0)) / F.col("alike")

    n, distinct = vocabulary.n_tokens, vocabulary.n_distinct
    in_network = vocabulary.token_counts()
    others = in_network[OTHER] + distinct - np.count_nonzero(in_network[1:]) + 1
    end = float(np.log10(vocabulary.documents + 1))
    return known.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_frequent") + n_rare + int(vocabulary.documents > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs + end - (F.col("n_words") + 1) * float(np.log10(n + distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("other_logs") + rare_logs - F.col("n_other") * float(np.log10(others))).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learnt from those that are not held out."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"))
