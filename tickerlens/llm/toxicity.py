"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what sets toxic texts apart and
one on what sets ordinary texts apart.  A text is read in windows of one word;
each window is compressed with either dictionary, and the bytes that the toxic
one saves say how much the word sounds like toxic text.  Savings are compared
with a row of thresholds, and a logistic calibration on labelled texts that the
dictionaries never saw turns the counts into a score from 0 to 1.

The model is learned from all labelled texts.  Tasks count n-grams and words
and add up the calibration's sums; only these totals reach the driver.

Words repeat, so every worker compresses a word once and remembers the saving.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.buffers import flat_utf8, text_slices
from tickerlens.llm.staging import read_table, staged

# Share of the labelled texts that trains the dictionaries; the others calibrate.
DICTIONARY_SHARE = 0.6
DICTIONARY_BYTES = 8_192
GRAM = 6
GRAM_BUCKETS = 1 << 22
# Buckets whose counts travel in one row.
BLOCK_BUCKETS = 1 << 13
# A dictionary takes words with a byte n-gram whose excess in its texts, in
# standard errors, is above this share of the largest excess found, and above the least.
DISTINCT_SHARE = 0.35
DISTINCT_LEAST = 5.0
# Where nothing sets its texts apart, a dictionary takes so many of their commonest words.
COMMON_WORDS = 1_000
# Rows of 64 bits in which labelled ids are marked.
MARK_WORDS = 1 << 18
THRESHOLDS = range(1, 9)
REMEMBERED_WORDS = 300_000
# Ends every window and both dictionaries.  zstandard starts no match in a
# block's last bytes and stores blocks that hardly shrink as they are; with an
# ending that both know, the saving on the word itself shows.
FILLER = b"\n0123456789ABCDEFGHIJKLMN"


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries, and the calibration: an intercept and a weight for each threshold."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def gram_buckets(text: bytes) -> np.ndarray:
    """Hash bucket of each byte n-gram of ``text``."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    size = max(len(raw) - GRAM + 1, 0)
    mixed = np.zeros(size, np.uint64)
    for i in range(GRAM if size else 0):
        mixed = mixed * np.uint64(0x100000001B3) + raw[i : i + size] + np.uint64(1)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - GRAM_BUCKETS.bit_length() + 1)).astype(np.int64)


def spaced(text: str) -> bytes:
    """The words of ``text``, each with one space before it."""
    return "".join(f" {w}" for w in text.split()).encode()


def gram_excess(own: np.ndarray, n: int, other: np.ndarray, m: int) -> np.ndarray:
    """How much oftener each bucket occurs in ``n`` own than in ``m`` other texts, in standard errors, from the texts of either that hold it."""
    n, m = max(n, 1), max(m, 1)
    both = (own + other + 1) / (n + m + 2)
    return ((own / n - other / m) / np.sqrt(both * (1 - both) * (1 / n + 1 / m))).astype(np.float32)


def distinct_grams(excess: np.ndarray) -> np.ndarray:
    """Whether each bucket sets texts apart, given its excess in them."""
    return excess > max(DISTINCT_LEAST, DISTINCT_SHARE * excess.max())


def telling(words: list[bytes], distinct: np.ndarray) -> np.ndarray:
    """Whether each of ``words``, all with a space before them, has an n-gram in a ``distinct`` bucket."""
    sizes = np.array([len(w) for w in words], np.int64)
    begins = np.cumsum(sizes) - sizes
    found = np.concatenate([[0], np.cumsum(distinct[gram_buckets(b"".join(words))])])
    last = len(found) - 1
    return found[np.minimum(begins + np.maximum(sizes - GRAM + 1, 0), last)] > found[np.minimum(begins, last)]


def word_counts(texts: list[str], distinct: np.ndarray | None) -> Counter:
    """How often ``texts`` have each word that is telling, or each word if nothing is ``distinct``."""
    counts = Counter(f" {w}".encode() for text in texts for w in text.split())
    if distinct is None:
        return counts
    words = list(counts)
    return Counter({w: counts[w] for w, kept in zip(words, telling(words, distinct), strict=True) if kept})


def dictionary_content(words: list[bytes]) -> bytes:
    """As many of ``words``, the commonest first, as a dictionary holds; there the commonest comes last."""
    kept = np.cumsum([len(w) for w in words]) <= DICTIONARY_BYTES - len(FILLER)
    return b"".join(w for w, k in list(zip(words, kept, strict=True))[::-1] if k) + b" "


def train_dictionary(own: list[str], other: list[str]) -> bytes:
    """Dictionary content for ``own`` texts: the words that set them apart from ``other`` texts, the commonest last.

    Where nothing sets them apart, their commonest words.
    """
    counts = []
    for texts in (own, other):
        seen = np.zeros(GRAM_BUCKETS, np.int64)
        for text in texts:
            seen[np.unique(gram_buckets(spaced(text)))] += 1
        counts.append(seen)
    distinct = distinct_grams(gram_excess(counts[0], len(own), counts[1], len(other)))
    words = word_counts(own, distinct).most_common() or word_counts(own, None).most_common(COMMON_WORDS)
    return dictionary_content([w for w, _ in words])


class WordSavings:
    """Bytes that the toxic dictionary saves on each word; remembers the words it met."""

    def __init__(self, model: ToxicityModel):
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=64, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        self.compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content + FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            )
            for content in (model.ordinary, model.toxic)
        ]
        self.known: dict[bytes, int] = {}

    def of(self, words: list[bytes]) -> np.ndarray:
        """The saving on each word, from 0 to the highest threshold."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := [w for w in words if w not in self.known]:
            windows = [b" " + w.strip() + FILLER for w in new]
            ordinary, toxic = (
                np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), np.int64, len(new)) for c in self.compressors
            )
            self.known.update(zip(new, np.clip(ordinary - toxic, 0, THRESHOLDS[-1]).tolist(), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def features(savings: WordSavings, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text a 1 and, for each threshold, the logarithm of one plus the words that reach it."""
    texts = len(offsets) - 1
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    begins[1:-1] |= space[:-1] & ~space[1:]
    cuts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    saved = savings.of(words.dictionary.to_pylist())[words.indices.to_numpy()]
    row = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    width = THRESHOLDS[-1] + 1
    counts = np.bincount(row * width + saved, minlength=texts * width).reshape(texts, width)
    reached = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, THRESHOLDS[0] :]
    return np.hstack([np.ones((texts, 1)), np.log1p(reached)])


def logistic_sums(rows: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the log-likelihood at ``weights``, summed over ``rows``: one line for the slope, then the matrix."""
    chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
    return np.vstack([rows.T @ (toxic - chance), (rows * (chance * (1 - chance))[:, None]).T @ rows])


def calibrate(sums: Callable[[np.ndarray], np.ndarray], ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, with a ridge on all weights but the intercept; ``sums`` gives the logistic sums at any weights."""
    width = 1 + len(THRESHOLDS)
    weights, penalty = np.zeros(width), np.diag([1e-6] + [ridge] * (width - 1))
    for _ in range(50):
        slope, *curve = sums(weights)
        step = np.linalg.solve(np.array(curve) + penalty, slope - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit on a few labelled texts at hand; with no toxic or no ordinary text the score is that share for all."""
    rows = list(dict(zip(texts, toxic, strict=True)).items())  # copies would pass for evidence
    cut = int(len(rows) * DICTIONARY_SHARE)
    own, other = ([t for t, label in rows[:cut] if label == kind] for kind in (1, 0))
    model = ToxicityModel(train_dictionary(own, other), train_dictionary(other, own), np.zeros(1 + len(THRESHOLDS)))
    held = rows[cut:]
    if not held:
        return model
    data, offsets = flat_utf8(pa.array([t for t, _ in held], pa.string()))
    labels = np.array([label for _, label in held], float)
    found = features(WordSavings(model), data, offsets)
    return replace(model, weights=calibrate(lambda weights: logistic_sums(found, labels, weights)))


def probably_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not among ``ids``; all others stay.

    Ids are marked in one table of bits, which has at most MARK_WORDS rows and is sent to all tasks.
    """
    hashed = F.xxhash64("doc_id")
    word, bit = F.pmod(hashed, F.lit(MARK_WORDS)).alias("_word"), F.shiftrightunsigned(hashed, 58).cast("int").alias("_bit")
    marks = ids.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    return rows.select("*", word, bit).join(F.broadcast(marks), "_word").filter(F.bit_get("_marks", F.col("_bit")) == 1).select(*rows.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic, trains) of every labelled text; copies are one, with the label that most of them have.

    ``trains`` marks those that train the dictionaries, drawn by a hash of the text.
    Labels and copies are settled by id and digest, so a text is shuffled once at most, and hardly any without a label.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.md5("text").alias("digest"), "text")
    firsts = texts.select("doc_id", "digest").join(marked, "doc_id").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    )
    # An id can repeat with its text; such rows lie together after the join.
    found = probably_in(texts, marked).join(firsts, ["doc_id", "digest"]).groupBy("doc_id", "digest")
    found = found.agg(F.first("text").alias("text"), F.first("toxic").alias("toxic"))
    parts = 1 << 30
    drawn = F.pmod(F.xxhash64("text"), F.lit(parts)) < int(DICTIONARY_SHARE * parts)
    return found.select("text", "toxic", drawn.alias("trains"))


def excess_in_toxic(texts: DataFrame) -> np.ndarray:
    """Excess of each bucket in the toxic among all ``texts`` (text, toxic); the driver gathers one number for each."""
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}

    def count(batches):
        seen = np.zeros((2, GRAM_BUCKETS), np.int32)
        for batch in text_slices(batches, "text"):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen[toxic, np.unique(gram_buckets(spaced(text)))] += 1
        blocks = seen.reshape(2, -1, BLOCK_BUCKETS)
        for block in np.flatnonzero(blocks.any(axis=(0, 2))).tolist():
            yield pa.RecordBatch.from_pydict({"block": [block], "numbers": [blocks[:, block].tobytes()]})

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BLOCK_BUCKETS), np.int64)
        for part in parts:
            block = part.column("block")[:1]
            for numbers in part.column("numbers"):
                total += np.frombuffer(numbers.as_buffer(), np.int32).reshape(total.shape)
        excess = gram_excess(total[1], sizes.get(1, 0), total[0], sizes.get(0, 0))
        yield pa.RecordBatch.from_arrays([block, pa.array([excess.tobytes()], pa.binary())], names=["block", "numbers"])

    schema = "block long, numbers binary"
    found = texts.select("text", "toxic").mapInArrow(count, schema).groupBy("block").applyInArrow(compare, schema).toArrow()
    excess = np.zeros((GRAM_BUCKETS // BLOCK_BUCKETS, BLOCK_BUCKETS), np.float32)
    for block, numbers in zip(found["block"].to_pylist(), found["numbers"], strict=True):
        excess[block] = np.frombuffer(numbers.as_buffer(), np.float32)
    return excess.reshape(-1)


def commonest_words(texts: DataFrame, distinct: np.ndarray | None, most: int) -> list[bytes]:
    """The commonest telling words of all ``texts``, or of all their words if nothing is ``distinct``; ``most`` at most."""
    shared = texts.sparkSession.sparkContext.broadcast(distinct)

    def run(batches):
        for batch in text_slices(batches, "text"):
            counts = word_counts(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts = texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """``model`` with the weights that fit all ``texts`` (text, toxic) best; each Newton step is one pass over their features."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def read(batches):
        savings = WordSavings(shared.value)
        for batch in text_slices(batches, "text"):
            found = features(savings, *flat_utf8(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(found), pa.list_(pa.float64()))], names=["toxic", "features"])

    table = staged(texts.select("text", "toxic").mapInArrow(read, "toxic int, features array<double>"), "toxicity-features")

    def sums(weights: np.ndarray) -> np.ndarray:
        shape = (len(weights) + 1, len(weights))

        def add(batches):
            total = np.zeros(shape)
            for batch in batches:
                rows = batch.column("features").flatten().to_numpy().reshape(-1, len(weights))
                total += logistic_sums(rows, batch.column("toxic").to_numpy(), weights)
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

        return sum((np.reshape(r["sums"], shape) for r in table.mapInArrow(add, "sums array<double>").collect()), np.zeros(shape))

    return replace(model, weights=calibrate(sums))


def fit_table(labelled: DataFrame) -> ToxicityModel:
    """Fit on all ``labelled`` texts (text, toxic, trains), a stored table."""
    training = labelled.filter("trains")
    excess = excess_in_toxic(training)
    contents = []
    for kind, own in ((1, excess), (0, -excess)):
        texts = training.filter(F.col("toxic") == kind)
        # No dictionary has room for more words than half its bytes.
        words = commonest_words(texts, distinct_grams(own), DICTIONARY_BYTES // 2) or commonest_words(texts, None, COMMON_WORDS)
        contents.append(dictionary_content(words))
    return calibrated(ToxicityModel(*contents, np.zeros(1 + len(THRESHOLDS))), labelled.filter("NOT trains"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every whole text of ``docs``.

    A null or empty text scores as a text without telling words; an empty
    table gives no rows; other columns are ignored; equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        savings = WordSavings(model)
        for batch in text_slices(batches, "text"):
            sums = features(savings, *flat_utf8(batch.column("text"))) @ model.weights
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, each judged by itself whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        savings = WordSavings(model)
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(features(savings, *flat_utf8(batch.column("text"))) @ model.weights < 0))

    return docs.mapInArrow(run, docs.schema)


def held_out_fold():
    """The fifth of all documents, by a checksum of their id, that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def learned_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model fitted on all of the folder's labelled documents outside the held-out fifth."""
    docs, labels = (read_table(spark, folder, name).filter(~held_out_fold()) for name in ("documents", "labels"))
    return fit_table(staged(labelled_texts(docs, labels), "labelled-texts"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    scores = score_toxicity(read_table(spark, folder, "documents"), learned_model(spark, folder))
    return scores.select("doc_id", held_out_fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
