"""Text quality from random-indexing word vectors and a two-layer network.

Every word form has a fixed sparse random index vector. Its word vector is the
sum of the index vectors of the words around it, gathered over a sample. The
same is done for word endings, which stand for forms that the sample lacks.
The vectors of a document are averaged and fed to a small network, whose
probabilities are calibrated by a temperature on held-back rows.

Vectors and network are fitted on a bounded sample of labelled rows; scoring
reads every text whole, inside the scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.textbytes import TextBlock, mix, text_blocks

SLOTS = 1 << 14
DIMS = 32
WIDTH = 2 * DIMS + 2
_INDEX = mix(np.arange(SLOTS * 4, dtype=np.uint64)).reshape(SLOTS, 4)


def _forms(block: TextBlock) -> tuple[list[np.ndarray], np.ndarray]:
    """Slot of each word and of each word's last three bytes, and the first word of each text."""
    starts, ends, first = block.words()
    prefix = block.prefix()
    slots = [block.hashes(prefix, s, ends) >> np.uint64(50) for s in (starts, np.maximum(starts, ends - 3))]
    return [s.astype(np.int64) for s in slots], first


def _index_vectors() -> np.ndarray:
    """Four entries of +1 or -1 for each slot."""
    vectors = np.zeros((SLOTS, DIMS), np.float32)
    signs = 1 - 2 * ((_INDEX >> np.uint64(40)) & np.uint64(1)).astype(np.float32)
    np.add.at(vectors, (np.arange(SLOTS)[:, None], (_INDEX % np.uint64(DIMS)).astype(np.int64)), signs)
    return vectors


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word and ending vectors over all texts of a partition, as one row."""
    index, total = _index_vectors(), np.zeros((2, SLOTS, DIMS))
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            (words, endings), first = _forms(block)
            near = np.zeros((len(words) + 2, DIMS), np.float32)
            near[1:-1] = index[words]
            near = near[:-2] + near[2:]
            for table, slots in zip(total, (words, endings)):
                for d in range(DIMS):
                    table[:, d] += np.bincount(slots, near[:, d], SLOTS)
    yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["vectors"])


@dataclass
class QualityModel:
    """Fitted vectors, network weights and temperature."""

    vectors: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def features(self, column: pa.Array) -> np.ndarray:
        """Mean word and ending vectors, share of words that repeat the one before, and length; zeros without words."""
        out = []
        for block in text_blocks(column):
            slots, first = _forms(block)
            n = np.diff(first)
            rows = np.zeros((len(n), WIDTH), np.float32)
            some = np.flatnonzero(n)
            if len(some):
                for k, (table, of) in enumerate(zip(self.vectors, slots)):
                    rows[some, k * DIMS : (k + 1) * DIMS] = np.add.reduceat(table[of], first[some], axis=0) / n[some, None]
                repeated = np.diff(slots[0], prepend=-1) == 0
                rows[some, -2] = np.add.reduceat(repeated.astype(np.float32), first[some]) / n[some]
                rows[:, -1] = np.log1p(n) / 10
            out.append(rows)
        return np.concatenate(out) if out else np.zeros((0, WIDTH), np.float32)

    def logits(self, x: np.ndarray) -> np.ndarray:
        mean, scale, w1, b1, w2, b2 = self.weights
        return np.tanh((x - mean) / scale @ w1 + b1) @ w2 + b2

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.logits(self.features(column)) / self.temperature, -30, 30)))


def _fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 400) -> tuple[list[np.ndarray], float]:
    """Adam on the mean log loss of four fifths of the rows, then the temperature that suits the last fifth best."""
    rng = np.random.default_rng(0)
    held = np.arange(len(y)) % 5 == 4
    mean, scale = x[~held].mean(0), x[~held].std(0) + 1e-3
    z = (x - mean) / scale
    net = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in net], [np.zeros_like(w) for w in net]
    for step in range(1, steps + 1):
        inner = np.tanh(z[~held] @ net[0] + net[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ net[2] + net[3], -30, 30))) - y[~held]) / (~held).sum()
        back = np.outer(error, net[2]) * (1 - inner**2)
        slopes = [z[~held].T @ back + 1e-4 * net[0], back.sum(0), inner.T @ error + 1e-4 * net[2], error.sum(keepdims=True)]
        for w, g, m, v in zip(net, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(np.zeros(0), [mean, scale, *net])
    logits = model.logits(x[held])
    loss = lambda t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean()
    return model.weights, min(np.geomspace(0.5, 4, 25), key=loss) if held.any() else 1.0


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: the CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> QualityModel | None:
    """Fit on up to about ``max_rows`` labelled documents that are not held out; None if there are none.

    Labels without a quality or an id are left out. Of several labels of one
    document the lowest counts.
    """
    usable = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    step = usable.count() // max_rows + 1
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality")  # about max_rows pairs of numbers
    tables = sample.coalesce(8).mapInArrow(_gather, "vectors binary").collect()  # eight tables at most
    vectors = sum((np.frombuffer(t.vectors, np.float32) for t in tables), np.zeros(2 * SLOTS * DIMS, np.float32)).reshape(2, SLOTS, DIMS)
    vectors = vectors / (np.linalg.norm(vectors, axis=2, keepdims=True) + 1e-6)
    model = QualityModel(vectors, [])

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(model.features(batch.column("text"))), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), x], ["doc_id", "quality", "x"])

    rows = sample.mapInArrow(pooled, "doc_id long, quality int, x array<float>").toPandas().sort_values("doc_id")
    if rows.empty:
        return None
    model.weights, model.temperature = _fit_network(np.stack(rows.x), rows.quality.to_numpy(float))
    return model


def _scores(model: QualityModel | None, column: pa.Array) -> np.ndarray:
    return np.full(len(column), 0.5) if model is None else model.scores(column).astype(float)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and ``score`` of every row; a null text counts as empty, and without a model every score is 0.5."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` that score at least 0.5, all columns kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            good = pa.array(_scores(model, pc.struct_field(row, "text")) >= 0.5)
            yield pa.RecordBatch.from_arrays([row.filter(good)], ["row"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(keep, rows.schema).select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
