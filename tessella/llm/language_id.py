"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney models of four characters, counted over
all labelled text with ordinary aggregations and joins. They are stored as
tables of character sequences with one log-probability per language. Tables
that fit a worker's memory become sorted arrays there, so a text is scored under
all languages with one search per character; larger ones stay where they are,
and the sequences of the texts are joined with them. Both ways give the same
scores. The language with the lowest cross-entropy per character wins; a text that
even that model explains worse than a plain letter-frequency model, by a margin
calibrated on all labelled text, is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.llm.characters import ORDER, sequences
from tessella.llm.words import chunks
from tessella.session import intermediates, materialize, table_path

#: Models above this size aren't sent to the workers.
HELD_BYTES = 128 << 20
UNDETERMINED = "und"
_SCORED_BYTES = 1 << 20
_SCORED_GRAMS = 1 << 16   # scored at once, however long a text is; bounds the temporary arrays
_COUNTED = 4_000_000
_ROUNDING = 1e-9          # a text's gain varies by less with the texts scored beside it
_VERDICT = "name string, score double, gain double"


@dataclass(frozen=True)
class HeldModels:
    """``probable[k]``/``backoff[k]``: sorted sequences/contexts of order k + 1 and log2 values per language."""

    languages: list[str]
    probable: list[tuple[np.ndarray, np.ndarray]]
    backoff: list[tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray

    def _log2(self, grams: np.ndarray, order: int) -> np.ndarray:
        if not order:
            return np.broadcast_to(self.unseen, (len(grams), len(self.languages)))
        found, at = _find(self.probable[order - 1][0], grams)
        out = self.probable[order - 1][1][at]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = grams[missing]
            shorter = self._log2(rest & _last(order - 1), order - 1)
            if order > 1:
                known, at = _find(self.backoff[order - 1][0], (rest >> 16) & _last(ORDER - 1))
                shorter = shorter + self.backoff[order - 1][1][at] * known[:, None]
            out[missing] = shorter
        return out

    def predict(self, texts: list) -> tuple[list, np.ndarray, np.ndarray]:
        """Language, confidence (0 to 1) and gain over letter frequencies (NaN without letters) of each text."""
        grams, starts, letters = sequences(texts)
        bounds = np.append(starts, len(grams))
        sums = np.zeros((2, len(texts), len(self.languages)))
        for at in range(0, len(grams), _SCORED_GRAMS):
            # Texts repeat their sequences a lot, so each different one is looked up once.
            piece = pa.array(grams[at:at + _SCORED_GRAMS]).dictionary_encode()
            different, places = piece.dictionary.to_numpy(), piece.indices.to_numpy()
            inside = np.clip(bounds - at, 0, len(piece))
            here = np.flatnonzero(np.diff(inside))
            for total, values in zip(sums, (self._log2(different, ORDER), self._log2(different & _last(1), 1))):
                for i, of_language in enumerate(values.T.astype(np.float64)):
                    total[here, i] += np.add.reduceat(of_language[places], inside[here])
        return _decide(self.languages, *sums, np.diff(bounds), letters)


@dataclass(frozen=True)
class LanguageModels:
    """The models as tables (``gram``, ``v``: log2 values per language) and, if they are small enough, ``held`` for the workers."""

    languages: list[str]
    probable: list[DataFrame]
    backoff: list[DataFrame]
    unseen: list[float]
    held: HeldModels | None
    margin: float = 0.0

    def predict(self, texts: list) -> tuple[list, np.ndarray, np.ndarray]:
        return self.held.predict(texts)


def _last(characters: int) -> int:
    """A mask for the last ``characters`` of a packed sequence."""
    return (1 << 16 * characters) - 1 if characters < ORDER else -1


def _find(keys: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    return keys[at] == grams, at


def _decide(languages: list[str], full: np.ndarray, plain: np.ndarray, n: np.ndarray, letters: np.ndarray):
    """Verdicts from each text's summed log2 probabilities under the models and under letter frequencies alone."""
    bits, plain = (-sums / np.maximum(n, 1)[:, None] for sums in (full, plain))
    least = bits.min(axis=1)
    weight = np.exp2(-(bits - least[:, None]) * np.minimum(letters, 50)[:, None])
    readable = letters > 0
    names = [languages[b] if r else UNDETERMINED for b, r in zip(bits.argmin(axis=1), readable)]
    return names, np.where(readable, 1 / weight.sum(axis=1), 0.0), np.where(readable, plain.min(axis=1) - least, np.nan)


def _verdicts(parts: list) -> pa.Array:
    return pa.StructArray.from_arrays([
        pa.array([n for p in parts for n in p[0]], pa.string()), pa.array([float(s) for p in parts for s in p[1]], pa.float64()),
        pa.array([float(g) for p in parts for g in p[2]], pa.float64())], ["name", "score", "gain"])


def _counts(batches):
    """Sequence counts per language of one task's texts."""
    held: dict[str, list] = {}

    def merge(parts):
        keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return [(keys, np.bincount(where, np.concatenate([p[1] for p in parts])).astype(np.int64))]

    for batch in batches:
        for first, part in chunks(batch.column("text")):
            rows: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").slice(first, len(part)).to_pylist(), part.to_pylist()):
                rows.setdefault(lang, []).append(text)
            for lang, texts in rows.items():
                parts = held.setdefault(lang, [])
                parts.append(np.unique(sequences(texts)[0], return_counts=True))
                if len(parts) > 1 and sum(len(p[0]) for p in parts[1:]) > max(_COUNTED // 8, len(parts[0][0])):
                    held[lang] = merge(parts)
    for lang, parts in held.items():
        keys, counts = merge(parts)[0]
        for at in range(0, len(keys), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys[part]), pa.string()), pa.array(keys[part]),
                                              pa.array(counts[part])], ["lang", "gram", "n"])


def _table(rows: DataFrame, key: str | Column, values: list) -> DataFrame:
    return materialize(rows.select((F.col(key) if isinstance(key, str) else key).alias("gram"),
                                   F.array(*(F.log2(v).cast("float") for v in values)).alias("v")), "language-models")


def _array(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = table.toArrow()
    keys = rows.column("gram").to_numpy()
    order = np.argsort(keys)
    return keys[order], rows.column("v").combine_chunks().flatten().to_numpy().reshape(len(keys), -1)[order]


def _margin(gains: DataFrame) -> float:
    """The gain that one text in 1,000 reaches at most, exactly, or 0 if that is above 0.

    The different gains are dealt to tasks by size, so that only the slice holding the wanted rank is sorted.
    """
    counts = materialize(gains.groupBy(F.least("gain", F.lit(0.0)).alias("gain")).agg(F.count("*").alias("n")), "gains")
    slices = materialize(counts.repartitionByRange("gain").withColumn("slice", F.spark_partition_id()), "gains")
    sizes = sorted(slices.groupBy("slice").agg(F.sum("n")).collect())
    rank = -(-sum(size for _, size in sizes) // 1_000)
    for number, size in sizes:
        if rank <= size:
            upto = F.sum("n").over(Window.partitionBy("slice").orderBy("gain")).alias("upto")
            ranked = slices.where(F.col("slice") == number).select("gain", upto)
            return ranked.where(F.col("upto") >= rank).agg(F.min("gain")).first()[0]
        rank -= size
    return 0.0


def fit_language_models(docs: DataFrame, held_bytes: int = HELD_BYTES) -> LanguageModels:
    """Count models on all rows of ``docs`` (``text``, ``lang``) with both columns filled.

    The same rows, all scored, set the rejection margin. Models of up to ``held_bytes``
    are sent to the workers.
    """
    labelled = docs.where("text is not null and lang is not null").select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = materialize(labelled.mapInArrow(_counts, "lang string, gram long, n long")
                         .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "character-counts")
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModels([], [], [], [], None)
    each = range(len(languages))
    table = counts.groupBy("gram").agg(*(F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"c{i}")
                                         for i, name in enumerate(languages)))
    tables = [materialize(table, "character-counts")]
    for order in range(ORDER - 1, 0, -1):  # shorter sequences count the different characters seen before them
        tables.append(materialize(tables[-1].groupBy(F.col("gram").bitwiseAND((1 << 16 * order) - 1).alias("gram")).agg(
            *(F.sum((F.col(f"c{i}") > 0).cast("long")).alias(f"c{i}") for i in each)), "character-counts"))
    shorter, probable, backoff, unseen = None, [], [], None
    for order, table in enumerate(reversed(tables), 1):
        ones = table.agg(F.count("*"), *(F.count_if(F.col(f"c{i}") == n) for n in (1, 2) for i in each)).first()
        discount = [(ones[1 + i] + 0.5) / (ones[1 + i] + 2 * ones[1 + len(each) + i] + 1) for i in each]
        context = F.shiftrightunsigned("gram", 16)
        totals = table.groupBy(context.alias("context")).agg(
            *(F.sum(f"c{i}").alias(f"t{i}") for i in each),
            *(F.sum((F.col(f"c{i}") > 0).cast("long")).alias(f"y{i}") for i in each))
        left = [F.when(F.col(f"t{i}") > 0, discount[i] * F.col(f"y{i}") / F.col(f"t{i}")).otherwise(1.0) for i in each]
        rows = table.withColumn("context", context).join(totals, "context")
        if shorter is None:
            uniform = 1.0 / (ones[0] + 1)
            lower = [F.lit(uniform) for _ in each]
            own = totals.select(*left).first()
            unseen = np.log2(np.array([float(v) * uniform for v in own], np.float32))
        else:
            rows = rows.withColumn("suffix", F.col("gram").bitwiseAND((1 << 16 * (order - 1)) - 1)).join(shorter, "suffix")
            lower = [F.col(f"q{i}") for i in each]
        shorter = materialize(rows.select(F.col("gram").alias("suffix"), *(
            (F.when(F.col(f"t{i}") > 0, F.greatest(F.col(f"c{i}") - discount[i], F.lit(0.0)) / F.col(f"t{i}")).otherwise(0.0)
             + left[i] * lower[i]).alias(f"q{i}") for i in each)), "character-models")
        probable.append(_table(shorter, "suffix", [F.col(f"q{i}") for i in each]))
        backoff.append(_table(totals, "context", left))
    size = sum(t.count() for t in probable + backoff) * (8 + 4 * len(languages))
    held = HeldModels(languages, [_array(t) for t in probable], [_array(t) for t in backoff], unseen) if size <= held_bytes else None
    models = LanguageModels(languages, probable, backoff, [float(v) for v in unseen], held)
    with intermediates(docs.sparkSession):
        gain = identify_languages(labelled.select("text"), models).select("language.gain").where("not isnan(gain)")
        return replace(models, margin=_margin(gain))


def _sequence_counts(batches):
    """For each text (``id``) its different sequences with their number, and its letters."""
    for batch in batches:
        for first, part in chunks(batch.column("text"), _SCORED_BYTES):
            grams, starts, letters = sequences(part.to_pylist())
            rows = np.repeat(np.arange(len(part)), np.diff(np.append(starts, len(grams))))
            order = np.lexsort((grams, rows))
            grams, rows = grams[order], rows[order]
            new = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1]))) if len(grams) else np.empty(0, int)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(rows[new] + first)), pa.array(grams[new]),
                pa.array(np.diff(np.append(new, len(grams)))), pa.array(letters[rows[new]].astype(np.int64))], ["id", "gram", "n", "letters"])


def _looked_up(grams: DataFrame, models: LanguageModels, order: int, name: str) -> DataFrame:
    """Log2 probabilities ``name`` of distinct packed sequences (``gram``), backing off to shorter ones where needed."""
    add = lambda total, values: F.when(values.isNull(), total).otherwise(F.zip_with(total, values, lambda a, b: a + b))
    mask = lambda characters: F.lit(_last(characters)).cast("long")
    rows = grams.select("gram", F.col("gram").bitwiseAND(mask(order)).alias("rest"), F.lit(False).alias("done"),
                        F.array_repeat(F.lit(0.0), len(models.languages)).alias("total"))
    for length in range(order, 0, -1):
        found = models.probable[length - 1].select(F.col("gram").alias("rest"), F.col("v").alias("found"))
        left = models.backoff[length - 1].select(F.col("gram").alias("context"), F.col("v").alias("left"))
        rows = rows.join(found, "rest", "left").withColumn("context", F.shiftright("rest", 16).bitwiseAND(mask(ORDER - 1)))
        rows = rows.join(left, "context", "left") if length > 1 else rows.withColumn("left", F.array(*(F.lit(v) for v in models.unseen)))
        rows = rows.select("gram", F.col("rest").bitwiseAND(mask(length - 1)).alias("rest"), (F.col("done") | F.col("found").isNotNull()).alias("done"),
                           F.when(F.col("done"), F.col("total")).when(F.col("found").isNotNull(), add(F.col("total"), F.col("found")))
                           .otherwise(add(F.col("total"), F.col("left"))).alias("total"))
    return rows.select("gram", F.col("total").alias(name))


def _joined_verdicts(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """``id`` and ``verdict`` of every text with letters, from joins with the stored models. Equal texts share an id and a verdict."""
    counts = materialize(texts.mapInArrow(_sequence_counts, "id string, gram long, n long, letters long"), "text-sequences")
    distinct = materialize(counts.select("gram").distinct(), "text-sequences")
    values = materialize(_looked_up(distinct, models, ORDER, "full").join(_looked_up(distinct, models, 1, "plain"), "gram"), "sequence-values")
    each = range(len(models.languages))
    sums = counts.join(values, "gram").groupBy("id").agg(
        F.array(*(F.sum(F.col("n") * F.col("full")[i]) for i in each)).alias("full"),
        F.array(*(F.sum(F.col("n") * F.col("plain")[i]) for i in each)).alias("plain"), F.sum("n").alias("n"), F.max("letters").alias("letters"))
    languages = models.languages
    square = lambda values: values.flatten().to_numpy().reshape(-1, len(languages))
    decide = F.arrow_udf(lambda full, plain, n, letters: _verdicts([_decide(languages, square(full), square(plain), n.to_numpy(), letters.to_numpy())]), _VERDICT)
    return sums.select("id", decide("full", "plain", "n", "letters").alias("verdict"))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``language``: ``name``, ``score`` (0 to 1), ``gain`` (bits) and ``accepted``.

    A null text and one without letters get ``und``, score 0 and no gain, and are not
    accepted, as is everything if nothing was learnt. Repeated rows get the same verdict
    each; very long texts are scored whole, in pieces.
    """
    rows, text = docs.select(F.struct("*").alias("row")), F.col("row.text").cast("string")
    if models.held is not None:
        held = docs.sparkSession.sparkContext.broadcast(models.held)
        predict = F.arrow_udf(lambda texts: _verdicts([held.value.predict(part.to_pylist()) for _, part in chunks(texts, _SCORED_BYTES)]), _VERDICT)
        # Called nondeterministic so that a filter on the verdict doesn't score every text a second time.
        judged = rows.withColumn("verdict", predict.asNondeterministic()(text))
    elif models.languages:
        verdicts = _joined_verdicts(docs.select(F.md5(F.col("text").cast("string")).alias("id"), F.col("text").cast("string").alias("text"))
                                    .where("text is not null"), models)
        judged = rows.join(verdicts, F.md5(text) == F.col("id"), "left")
    else:
        judged = rows.withColumn("verdict", F.lit(None).cast(f"struct<{_VERDICT.replace(' ', ':').replace(',:', ',')}>"))
    gain = F.coalesce("verdict.gain", F.lit(float("nan")))
    return judged.select("row", F.struct(
        F.coalesce("verdict.name", F.lit(UNDETERMINED)).alias("name"), F.coalesce("verdict.score", F.lit(0.0)).alias("score"), gain.alias("gain"),
        (~F.isnan(gain) & (gain >= models.margin - _ROUNDING)).alias("accepted")).alias("language"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them and predicted for all."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    models = fit_language_models(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"),
        F.col("language.name").alias("lang_pred"), "language.score", "language.accepted")
