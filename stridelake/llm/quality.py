"""Quality scores from compression with two dictionaries.

One zstandard dictionary is built from text labelled good, one from text labelled bad. A
text shrinks more with the dictionary of its own kind, so the difference of the two
compressed sizes, over their sum, tells the kinds apart. A logistic curve fitted on
labelled texts that neither dictionary has seen turns it into a probability. The curve
also gets the compressed share of the text, since text that repeats itself shrinks to
nothing with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import id_and_text, id_bucket, read_corpus, text_slices, without

#: Labelled texts read for each class: half build the dictionary, half fit the curve.
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: Texts are compressed in pieces, so that a long text doesn't become its own dictionary.
PIECE_BYTES = 1024
#: Bytes that any compressed piece has, whatever it holds.
FRAME_BYTES = 6


@dataclass
class QualityModel:
    """Two dictionaries and the weights of the logistic curve over their sizes."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def scorer(self):
        """A function from a list of texts (bytes) to their scores."""
        packers = [_packer(self.good), _packer(self.bad)]
        return lambda texts: _logistic(_features(texts, packers) @ self.weights)


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"\n".join(pieces)[-DICTIONARY_BYTES:]


def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_dict_id=False)


def _features(texts: list[bytes], packers: list[zstandard.ZstdCompressor]) -> np.ndarray:
    sizes = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        for piece in _pieces(text):
            for k, packer in enumerate(packers):
                sizes[i, k] += len(packer.compress(piece)) - FRAME_BYTES
    length = np.array([len(t) for t in texts], float)
    total = sizes.sum(axis=1) + 20
    difference = 20 * (sizes[:, 1] - sizes[:, 0]) / total
    share = 3 * np.log(total / (2 * length + 20))
    return np.column_stack([np.ones(len(texts)), difference, share, difference**2, share**2, difference * share])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps that never climb."""
    sample_weight = sample_weight / sample_weight.mean()

    def loss(w: np.ndarray) -> float:
        return float(sample_weight @ np.logaddexp(0, -(2 * y - 1) * (x @ w)) + ridge * w @ w / 2)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = _logistic(x @ w)
        slope = x.T @ (sample_weight * (p - y)) + ridge * w
        curve = (x.T * (sample_weight * p * (1 - p))) @ x + ridge * np.eye(len(w))
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-7:
            break
    return w


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled texts of each class, picked by a hash of the id.

    ``labels`` has (doc_id, quality) with quality 1 for good and 0 for bad; other values
    are not used. Without labelled texts of both classes every score is the share of the
    good ones, or one half where there are none at all.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for q in (0, 1)]
    rows = (id_and_text(docs).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .select("quality", "text").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(2 * sample_rows).collect())
    texts = {q: [r["text"].encode("utf-8", "surrogatepass") for r in rows if r["quality"] == q] for q in (0, 1)}
    if min(map(len, texts.values())) < 2:
        n = {q: len(t) for q, t in texts.items()}
        odds = np.log((n[1] or 1e-9) / (n[0] or 1e-9)) if n[0] + n[1] else 0.0
        return QualityModel(b" ", b" ", np.array([odds, 0, 0, 0, 0, 0]))
    good, bad = (_dictionary(texts[q][::2]) for q in (1, 0))
    held = [(t, q) for q in (0, 1) for t in texts[q][1::2]]
    y = np.array([q for _, q in held], float)
    weight = np.array([share[q] / len(texts[q][1::2]) for _, q in held])
    x = _features([t for t, _ in held], [_packer(good), _packer(bad)])
    return QualityModel(good, bad, fit_logistic(x, y, weight))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that the whole text is good.

    A null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in text_slices(batches):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(texts))], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(scored, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are likelier bad than good; columns unchanged."""
    scores = score_quality(docs, train_quality_model(docs, labels))
    return without(docs, scores.where("score < 0.5"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").where(id_bucket(3) != 1)
    scores = score_quality(docs, train_quality_model(docs, labels))
    return scores.select("doc_id", (id_bucket(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
