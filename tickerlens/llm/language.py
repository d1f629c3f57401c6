"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams per language give a matrix of log probabilities, whose
size depends on the number of languages and buckets alone.  Every task gets
it and scores whole batches in numpy: the n-grams of all texts of a batch are
hashed together, looked up for each language and summed by text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.buffers import flat_utf8, text_slices
from tickerlens.llm.staging import read_table

LENGTHS = (1, 2, 3)
BUCKETS = 1 << 15
SMOOTHING = 0.5
# Labelled texts that the model is fitted on, about; more would not change it.
TRAINING_ROWS = 20_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and log probabilities by language and bucket; a last bucket weighs nothing."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each character of all texts, and the texts' offsets in characters.

    Characters too close to their text's end for an n-gram get the bucket
    BUCKETS, which counts for nothing.
    """
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    bounds = before[offsets]
    mixed = np.full(len(points), length, np.uint32)
    for i in range(length):
        mixed[: len(points) - i] = mixed[: len(points) - i] * np.uint32(0x01000193) ^ points[i:]
    mixed *= np.uint32(0x9E3779B1)
    buckets = (mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32)
    for i in range(1, length):
        tails = bounds[1:] - i
        buckets[tails[tails >= bounds[:-1]]] = BUCKETS
    return buckets, bounds


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled`` (text, lang); the driver gathers one row per language and bucket."""

    def run(batches):
        for batch in text_slices(batches, "text", 1 << 24):
            names = batch.column("lang").to_pylist()
            data, offsets = flat_utf8(batch.column("text"))
            for lang in set(names):
                rows = np.array([n == lang for n in names])
                total = np.zeros(BUCKETS + 1, np.int64)
                for n in LENGTHS:
                    buckets, bounds = ngram_buckets(data, offsets, n)
                    total += np.bincount(buckets[np.repeat(rows, np.diff(bounds))], minlength=BUCKETS + 1)
                total[BUCKETS] = rows.sum()  # the texts themselves, for the prior
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], names=["lang", "bucket", "n"])

    counts = labelled.select("text", "lang").mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.collect()
    languages = tuple(sorted({r["lang"] for r in rows}))
    table = np.zeros((len(languages), BUCKETS + 1))
    for r in rows:
        table[languages.index(r["lang"]), r["bucket"]] = r["n"]
    texts = table[:, BUCKETS].copy()
    table[:, :BUCKETS] += SMOOTHING
    table[:, BUCKETS] = 1
    weights = np.log(table) - np.log(table[:, :BUCKETS].sum(axis=1, keepdims=True))
    weights[:, BUCKETS] = 0
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), weights.astype(np.float32))


def score(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Posterior probability of each language (columns) for each text (rows)."""
    total = np.tile(model.priors, (len(offsets) - 1, 1))
    for n in LENGTHS:
        buckets, bounds = ngram_buckets(data, offsets, n)
        filled = np.flatnonzero(np.diff(bounds))
        for k in range(len(model.languages)) if len(filled) else ():
            total[filled, k] += np.add.reduceat(model.weights[k][buckets], bounds[:-1][filled], dtype=np.float64)
    total -= total.max(axis=1, keepdims=True)
    odds = np.exp(total)
    return odds / odds.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every whole text of ``docs``.

    ``und`` with score 0 where the text is null, empty or has no letter, or
    where the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in text_slices(batches, "text"):
            odds = score(model, *flat_utf8(batch.column("text")))
            best = odds.argmax(axis=1)
            known = batch.column("lettered").to_pylist()
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            top = np.where(known, odds[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(top)], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = docs.select("doc_id", "text", lettered)
    if not model.languages:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def sampled(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` of ``rows``, chosen by a hash of ``key``; all of them where there are fewer."""
    parts = 1 << 30
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.filter(F.pmod(F.xxhash64(key), F.lit(parts)) < int(share * parts))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the third of them marked that the model never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    known = docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = fit(sampled(known, F.col("doc_id"), TRAINING_ROWS))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
