"""Toxicity scores from a linear model over character sequences.

A text is the set of its sequences of three to five characters, hashed. Each
feature is scaled by its naive Bayes log-count ratio between toxic and other
texts, and a logistic regression weighs the scaled features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.characters import sequences
from tessella.llm.words import chunks, mix
from tessella.session import table_path

FEATURE_BITS = 18
TRAINING_DOCS = 4_000   # labelled texts that the model is fitted on, half of them toxic if there are enough
_SCORED_BYTES = 1 << 20
_EPOCHS, _BATCH, _RATE, _SHRINK = 80, 64, 0.2, 1e-3
_LEAST_TEXTS, _LEAST_SPREADS = 5, 3


def features(texts: list) -> list[np.ndarray]:
    """The distinct hashed sequences of each text."""
    grams, starts, _ = sequences(texts)
    if not len(grams):
        return [np.empty(0, np.int64)] * len(texts)
    before = np.concatenate(([0], grams[:-1] >> 48 & 0xFFFF))
    before[starts[starts < len(grams)]] = 0
    packed = grams.astype(np.uint64)
    drop = np.uint64(64 - FEATURE_BITS)
    hashed = np.stack([mix(packed & np.uint64((1 << 48) - 1)) >> drop, mix(packed + np.uint64(1)) >> drop,
                       mix(packed ^ mix(before.astype(np.uint64) + np.uint64(2))) >> drop]).astype(np.int64)
    out, seen = [], np.zeros(1 << FEATURE_BITS, bool)
    for a, b in zip(starts, np.append(starts[1:], len(grams))):
        own = hashed[:, a:b].ravel()
        if len(own) < 2_000:
            out.append(np.unique(own))
        else:
            seen[own] = True
            out.append(np.flatnonzero(seen))
            seen[out[-1]] = False
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the scaled features (scaling included) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list) -> list[float]:
        return [float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[f].sum(dtype=np.float64), -500, 500))))
                for f in features(texts)]


def fit(rows: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Fit the model to the feature sets of labelled texts (a few thousand).

    Features of few texts, and those about as common in both kinds of text, are
    left out, so the model can't learn single texts by heart.
    """
    size = 1 << FEATURE_BITS
    share = np.clip((toxic.sum() + 0.5) / (len(toxic) + 1), 1e-6, 1 - 1e-6)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    texts = np.array([(toxic == 0).sum(), (toxic == 1).sum()])[:, None]
    count = np.stack([np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == label]), minlength=size)
                      for label in (0, 1)])
    rate = (count + 1) / (texts + 2)
    ratio = np.log(rate[1]) - np.log(rate[0])
    spread = np.sqrt((rate * (1 - rate) / texts).sum(axis=0))
    used = np.flatnonzero((count.sum(axis=0) >= _LEAST_TEXTS) & (np.abs(rate[1] - rate[0]) >= _LEAST_SPREADS * spread))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    rows, ratio = [place[r][place[r] >= 0] for r in rows], ratio[used]

    weights, squares = np.zeros(len(used)), np.full(len(used), 1e-8)
    intercept, rng = 0.0, np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // _BATCH)):
            flat = np.concatenate([rows[i] for i in part])
            owner = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            margin = intercept + np.bincount(owner, (weights * ratio)[flat], len(part))
            error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic[part]
            slope = ratio * np.bincount(flat, error[owner], len(used)) / len(part) + _SHRINK * weights
            squares += slope ** 2
            weights -= _RATE * slope / np.sqrt(squares)
            intercept -= _RATE * error.mean()
    out = np.zeros(size, np.float32)
    out[used] = weights * ratio
    return ToxicityModel(out, float(intercept))


def _fit_batches(batches):
    rows, toxic = [], []
    for batch in batches:
        toxic += batch.column("toxic").to_pylist()
        rows += [np.frombuffer(f, np.int32).astype(np.int32) for f in batch.column("features").to_pylist()]
    if rows:
        order = np.lexsort((np.array([len(r) for r in rows]), [int(mix(r.astype(np.uint64)).sum(dtype=np.uint64) >> np.uint64(1)) for r in rows]))
        model = fit([rows[i] for i in order], np.array(toxic)[order])
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.intercept])], ["weights", "intercept"])


def _feature_batches(batches):
    for batch in batches:
        found = [f.astype(np.int32).tobytes() for _, part in chunks(batch.column("text"), _SCORED_BYTES)
                 for f in features(part.to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "features"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Rows without a label are ignored. The fit takes about ``training_docs``
    labelled documents, chosen by a hash of their id, half of them toxic as
    far as there are so many, and runs in one task on their feature sets.
    Without labels of both kinds all texts score the share of toxic ones.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    sizes = dict(known.groupBy("toxic").count().collect())
    chosen = F.lit(0.0)
    for label, count in sizes.items():
        chosen = F.when(F.col("toxic") == label, min(1.0, training_docs / 2 / count)).otherwise(chosen)
    sample = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < chosen * 1_000_000)
    model = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("toxic", "text")
             .mapInArrow(_feature_batches, "toxic int, features binary").repartition(1)
             .mapInArrow(_fit_batches, "weights binary, intercept double").first())
    if model is None:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0)
    return ToxicityModel(np.frombuffer(model[0], np.float32), model[1])


def toxicity_score(spark: SparkSession, model: ToxicityModel):
    """A function from a text column to its score between 0 and 1; null texts score as empty ones."""
    held = spark.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(
        [s for _, part in chunks(texts, _SCORED_BYTES) for s in held.value.score(part.to_pylist())], pa.float64()), "double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids; 0.7 and more counts as toxic."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    score = toxicity_score(spark, fit_toxicity(docs, labels.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
