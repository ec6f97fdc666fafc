"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and one linear classifier over character n-grams
predicts each bit. Decoding weighs every bit by how sure its classifier is and takes the
nearest codeword, so a few wrong bits do no harm. A text is flagged as ambiguous when the
second codeword is almost as near.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import id_and_text, id_bucket, read_corpus, text_bytes, text_slices

#: Texts that the classifiers are fitted on, shared evenly between the languages.
SAMPLE_ROWS = 2000
FEATURES = 4096
#: Texts whose features are held at once.
ROWS_AT_ONCE = 1000
RIDGE = 0.3
#: Sharpness of the score, and the lead below which a text is ambiguous.
SHARPNESS = 6.0
CLEAR_LEAD = 0.2
UNKNOWN = "und"

#: ASCII letters in lower case and all bytes beyond ASCII count; the rest is a space.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Language names, their codewords (+1 or -1) and the weights of each bit's classifier."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """``n`` codewords as rows: every way to split a few languages in two, else random splits."""
    if n <= 5:
        bits = np.array([[k >> i & 1 for k in range(1, 1 << (n - 1))] for i in range(n)]) if n > 1 else np.ones((n, 1))
        return np.where(bits > 0, 1.0, -1.0)
    r, best, widest = np.random.default_rng(0), None, -1
    width = 10 * int(np.ceil(np.log2(n)))
    for _ in range(20):
        code = np.column_stack([r.permutation(np.where(np.arange(n) % 2, 1.0, -1.0)) for _ in range(width)])
        apart = int((width - np.max((code @ code.T)[~np.eye(n, dtype=bool)])) // 2)
        if apart > widest:
            best, widest = code, apart
    return best


def ngram_features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of hashed counts of 2- and 3-byte grams, at length one."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    found = np.zeros(n * FEATURES)
    folded = _FOLD[data]
    row = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(offsets))
    gram = folded.copy()
    for width in (2, 3):
        gram = gram[:-1] * np.uint32(0x01000193) + folded[width - 1:]
        here, there = row[:len(gram)], row[width - 1:]
        hashed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        whole = here == there
        found += np.bincount((here + hashed)[whole], minlength=n * FEATURES)
    found = np.sqrt(found.reshape(n, FEATURES))
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1)).astype(np.float32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 20, rows=ROWS_AT_ONCE):
        rows = [r.tobytes() for r in ngram_features(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "features"])


def train_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` rows of ``docs`` (doc_id, text, lang), picked by a hash of the id.

    Rows without language or text are not used.
    """
    known = docs.select("lang", "text", "doc_id").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNKNOWN], codewords(1), np.zeros((FEATURES + 1, 1)))
    each = max(1, sample_rows // len(languages))
    shares = docs.sparkSession.createDataFrame([(k, min(1.0, each / n)) for k, n in counts.items()],
                                               "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    picked = known.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", "text")
    rows = picked.mapInArrow(_feature_rows, "lang string, features binary").limit(2 * sample_rows).collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["features"])))
    code = codewords(len(languages))
    if not rows:
        return LanguageModel(languages, code, np.zeros((FEATURES + 1, code.shape[1])))
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in rows]).astype(float)
    x = np.column_stack([x, np.ones(len(x))])
    target = code[[languages.index(r["lang"]) for r in rows]]
    # Ridge regression of every bit at once, over rows, which are fewer than features.
    weights = x.T @ np.linalg.solve(x @ x.T + RIDGE * np.eye(len(x)), target)
    return LanguageModel(languages, code, weights)


def decode(model: LanguageModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest codeword, its score (0 to 1) and its lead over the second."""
    margins = features @ model.weights[:-1] + model.weights[-1]
    loss = np.exp(-margins[:, None, :] * model.code[None]).mean(axis=2)
    share = np.exp(-SHARPNESS * (loss - loss.min(axis=1, keepdims=True)))
    share /= share.sum(axis=1, keepdims=True)
    ranked = np.sort(share, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
    return loss.argmin(axis=1), share.max(axis=1), lead


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row, from the whole text.

    A null text or one without any letter is ``und`` with score 0 and not ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in text_slices(batches, limit=1 << 20, rows=ROWS_AT_ONCE):
            best, score, lead = decode(model, ngram_features(batch.column(1)))
            letters = np.array([any(map(str.isalpha, t)) for t in batch.column(1).to_pylist()], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                 pa.array(np.where(letters, score, 0.0)), pa.array(letters & (lead < CLEAR_LEAD))],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    return id_and_text(docs).mapInArrow(identified, "doc_id long, lang_pred string, score double, ambiguous boolean")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.where(id_bucket(5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", (id_bucket(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")
