"""Language identification by sparse multinomial logistic regression.

A text's features are its character n-grams of one to three characters, hashed
into buckets and weighted by TF-IDF.  Weights are learned document by document
with follow-the-regularised-leader: each weight has its own learning rate, an
L1 penalty keeps most at zero, and an L2 penalty keeps the others small.
Finally one temperature is fitted on documents that training left out, so that
scores are calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sessionlens.llm.text_arrays import mix, small_slices

BUCKETS = 1 << 15
#: Labelled documents that the classifier learns from, at most; languages get equal parts.
SAMPLE = 4_000
UNKNOWN = "und"
_SLICE = 1 << 17


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of lower-cased texts, each with a space before it, and the text of each."""
    points = np.frombuffer("".join(" " + t.lower() for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([1 + len(t.lower()) for t in texts])
    return points, np.repeat(np.arange(len(texts)), lengths)


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams and the text of each, in parts of bounded size."""
    points, text = _characters(texts)
    for low in range(0, len(points), _SLICE):
        own, of = points[low:low + _SLICE + 2].astype(np.uint64), text[low:low + _SLICE + 2]
        codes = own + np.uint64(1)
        for n in (1, 2, 3):
            if n > 1:
                codes = codes[:-1] * np.uint64(0x110001) + own[n - 1:]
            stop = min(len(codes), _SLICE)
            whole = of[:stop] == of[n - 1:n - 1 + stop]
            yield (mix(codes[:stop][whole]) % np.uint64(BUCKETS)).astype(np.int32), of[:stop][whole]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # bucket x language, inverse document frequencies included
    temperature: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for buckets, text in ngram_buckets(texts):
            counts += np.bincount(text, minlength=len(texts))
            for k in range(len(self.languages)):
                sums[:, k] += np.bincount(text, self.weights[k][buckets], minlength=len(texts))
        return _softmax(sums / np.maximum(counts, 1)[:, None] / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text and their shares among its n-grams."""
    for batch in small_slices(batches):
        buckets, shares = [], []
        for text in batch.column("text").to_pylist():
            counts = sum(np.bincount(b, minlength=BUCKETS) for b, _ in ngram_buckets([text]))
            buckets.append(np.flatnonzero(counts).astype(np.int32))
            shares.append((counts[buckets[-1]] / counts.sum()).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(buckets), pa.array(shares)], ["lang", "buckets", "shares"])


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 3, rate: float = 0.5,
        l1: float = 1e-3, l2: float = 1e-3) -> Model | None:
    """Learn from (language, buckets, shares) rows; every eighth row sets the temperature.  None without rows."""
    languages = sorted({r[0] for r in rows})
    if not languages:
        return None
    number = {x: i for i, x in enumerate(languages)}
    n_docs = np.zeros(BUCKETS)
    for _, buckets, _ in rows:
        n_docs[buckets] += 1
    idf = np.log((1 + len(rows)) / (1 + n_docs)) + 1
    scale = lambda buckets, shares: shares * idf[buckets]
    held = [r for i, r in enumerate(rows) if i % 8 == 7] or rows
    learned = [r for i, r in enumerate(rows) if i % 8 != 7]
    z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(learned)):
            language, buckets, shares = learned[i]
            x = scale(buckets, shares)
            now = weights(buckets)
            error = _softmax(_GAIN * (x @ now))
            error[number[language]] -= 1
            gradient = _GAIN * x[:, None] * error
            more = n[buckets] + gradient ** 2
            z[buckets] += gradient - (np.sqrt(more) - np.sqrt(n[buckets])) / rate * now
            n[buckets] = more
    final = _GAIN * weights(slice(None))
    logits = np.array([scale(b, s) @ final[b] for _, b, s in held])
    truth = np.array([number[r[0]] for r in held])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.05, 20, 61), key=loss)
    return Model(languages, np.ascontiguousarray((idf[:, None] * final).T), float(temperature))


#: Shares of n-grams are far below one; this factor brings a document's features to the scale the learning rate expects.
_GAIN = 30.0


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit a model on up to ``sample`` distinct texts with a ``lang``, in equal parts for each language.

    Texts are chosen by their hash.  Rows without text or language are left out.
    """
    usable = labelled.select("lang", "text", F.xxhash64("text").alias("draw")).filter("lang is not null and text <> ''")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    each = max(1, sample // len(sizes))
    # Somewhat more than needed passes the first filter; the rank makes the bound exact.
    share = F.create_map(*(F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, 1.5 * each / n))))
    drawn = usable.filter(F.pmod("draw", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).dropDuplicates(["lang", "draw"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    table = drawn.withColumn("rank", rank).filter(F.col("rank") <= each).orderBy("draw", "lang").select("lang", "text").mapInArrow(
        _features, "lang string, buckets array<int>, shares array<float>").toArrow()
    return fit([(lang.as_py(), buckets.values.to_numpy(), shares.values.to_numpy())
                for lang, buckets, shares in zip(*table.columns)])


def predict(model: Model | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
    if known:
        chances = model.probabilities([texts[i] for i in known])
        for i, k, p in zip(known, chances.argmax(axis=1), chances.max(axis=1)):
            names[i], scores[i] = model.languages[k], p
    return names, scores


def _add_languages(model: Model | None):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            names, scores = predict(model, batch.column("text").to_pylist())
            yield batch.drop_columns(["text"]).append_column("lang_pred", pa.array(names)).append_column("score", pa.array(scores))
    return add


def _keep_identified(model: Model | None, least: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            names, scores = predict(model, batch.column("text").to_pylist())
            yield batch.filter(pa.array([n != UNKNOWN and s >= least for n, s in zip(names, scores)]))
    return keep


def identify_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """Language and calibrated score of every document: ``doc_id``, ``lang_pred`` and ``score``.

    Only ``text`` is looked at, and all of it.  Null texts, texts without a
    letter, and all texts if there is no model, are ``und`` with score zero.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _add_languages(model), "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: Model | None, least: float = 0.5) -> DataFrame:
    """Documents with a language whose score reaches ``least``, with all their columns."""
    return docs.mapInArrow(_keep_identified(model, least), docs.schema)


def fold(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """Fold of a document by the CRC-32 of its id; rows without an id are in fold -1."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds)), F.lit(-1))


def languages_report(spark, data_dir: str, held_out_fold: int = 2) -> DataFrame:
    """Predicted language of every document; one fold in four is kept out of training to measure accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.filter(fold() != held_out_fold))
    return identify_languages(docs, model).select(
        "doc_id", (fold() == held_out_fold).alias("held_out"), "lang_pred", "score")
