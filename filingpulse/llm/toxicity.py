"""Toxicity: score texts with subword embeddings averaged into a linear softmax.

Each word gives itself and its pieces of 3 to 5 bytes, with the word's ends
marked. Every piece has a small embedding; a text is the average of its pieces'
embeddings, and a linear softmax turns that average into a probability.
Embeddings and softmax are trained together, in numpy, from a start at each
piece's log odds. A misspelt or inflected insult that no training text holds
still shares most of its pieces with known ones.

Only telling pieces have an embedding: those that texts of one label hold more
often than chance explains. All others are left out of the average, so a few
insults in a long text count as much as in a short one.

Repeats of a word count by their square root, so that one word said a hundred
times does not decide alone, and texts of few telling pieces are filled up with
neutral ones, so that a short text needs more than a chance likeness.

The model is fitted on a bounded sample of labelled rows (``MOST_LABELLED`` of
each label). Scoring then reads every text in full. As the model is linear
after averaging, one number for each piece is all that the tasks need.

Words are digits, ASCII letters in lower case and characters beyond ASCII. A
null or empty text has no pieces and gets the score of the softmax's bias.
Without rows of both labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.llm.text_arrays import ALNUM_WORD, Texts, find_words, hashes, slices
from filingpulse.sources.tables import table_path

#: Greatest number of labelled rows taken for training, for label 0 and label 1.
MOST_LABELLED = (3000, 2000)
THRESHOLD = 0.7

PIECE_BYTES = (3, 4, 5)
#: Texts of fewer telling pieces are filled up with neutral ones to this number.
LEAST_PIECES = 30
#: A piece is telling if its count among toxic texts is so many standard deviations off, and its log odds so far from 0.
MIN_DEVIATIONS, MIN_LOG_ODDS = 3, 1
BUCKETS = 1 << 17
DIMENSIONS = 4
EPOCHS = 10
BATCH = 128
STEP = 0.12


@dataclass
class Pieces:
    """Distinct words of several texts with their pieces, and how much each word counts in each text."""

    bucket: np.ndarray
    first: np.ndarray  # of each distinct word in ``bucket``
    word: np.ndarray
    weight: np.ndarray  # of each entry of ``word``
    text_first: np.ndarray  # of each text in ``word`` and ``weight``

    def totals(self, of_word: np.ndarray) -> np.ndarray:
        """For each text, the weighted sum of a value over its words."""
        return np.diff(np.append(0.0, np.cumsum(of_word[self.word] * self.weight))[self.text_first])


def find_pieces(texts: Texts) -> Pieces:
    words = find_words(texts, ALNUM_WORD)
    value = hashes(texts.sums(lower=True), words.start, words.end)
    distinct, sample, number = np.unique(value, return_index=True, return_inverse=True)
    start, length = words.start[sample], words.end[sample] - words.start[sample]
    # Write the distinct words one after another, each between two marks.
    room = length + 2
    at = np.cumsum(room) - room
    marked = np.full(room.sum(), 0x01, np.uint8)
    inner = np.arange(length.sum()) + np.repeat(at + 1 - (np.cumsum(length) - length), length)
    marked[inner] = texts.data[inner - np.repeat(at + 1 - start, length)]
    sums = Texts(marked, np.array([0, len(marked)])).sums(lower=True)
    owner, bucket = [np.arange(len(distinct))], [distinct]
    for n in PIECE_BYTES:
        count = np.maximum(room - n + 1, 0)
        begin = np.arange(count.sum()) + np.repeat(at - (np.cumsum(count) - count), count)
        owner.append(np.repeat(np.arange(len(distinct)), count))
        bucket.append(hashes(sums, begin, begin + n))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(bucket)[order] & np.uint64(BUCKETS - 1)).astype(np.int32)
    n = max(len(distinct), 1)
    held, times = np.unique(words.text * n + number, return_counts=True)
    text_first = np.searchsorted(held, np.arange(len(texts) + 1) * n)
    return Pieces(buckets, np.searchsorted(owner[order], np.arange(len(distinct) + 1)), held % n, np.sqrt(times), text_first)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's pieces as distinct buckets with their amounts."""
    for rows, texts in slices(batches):
        found = find_pieces(texts)
        counts = np.diff(found.first)
        buckets, amounts = [], []
        for a, b in zip(found.text_first[:-1], found.text_first[1:], strict=True):
            words = found.word[a:b]
            each = counts[words]
            at = np.arange(each.sum()) + np.repeat(found.first[words] - (np.cumsum(each) - each), each)
            bucket, place = np.unique(found.bucket[at], return_inverse=True)
            buckets.append(bucket.astype("<i4").tobytes())
            amounts.append(np.bincount(place, np.repeat(found.weight[a:b], each), len(bucket)).astype("<f4").tobytes())
        columns = [rows.column(0), pa.array(buckets, pa.binary()), pa.array(amounts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["toxic", "buckets", "amounts"])


@dataclass
class Model:
    """The fitted model, folded into one weight for each piece; ``telling`` marks the pieces that count."""

    weights: np.ndarray
    telling: np.ndarray
    bias: float


def _log_odds(labels: np.ndarray, buckets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How much oftener, as a logarithm, toxic texts hold each piece than others do, and which pieces are telling."""
    held, odds = [], []
    for label in (0, 1):
        own = np.flatnonzero(labels == label)
        held.append(np.bincount(np.concatenate([buckets[i] for i in own]), minlength=BUCKETS))
        odds.append(np.log((held[label] + 3 * len(own) / len(labels)) / (len(own) + 3)))
    log_odds, toxic = odds[1] - odds[0], labels.mean()
    usual = (held[0] + held[1] + 1) / (len(labels) + 2)
    spread = np.sqrt(len(labels) * toxic * (1 - toxic) * usual * (1 - usual) + 0.1)
    unusual = np.abs(held[1] - len(labels) * toxic * usual) >= MIN_DEVIATIONS * spread
    return log_odds, unusual & (np.abs(log_odds) >= MIN_LOG_ODDS)


def fit(labels: np.ndarray, buckets: list[np.ndarray], amounts: list[np.ndarray], seed: int = 1) -> Model:
    """Train embeddings and softmax together."""
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, bool), 0.0)
    log_odds, telling = _log_odds(labels, buckets)
    shares = [amount[telling[bucket]] for bucket, amount in zip(buckets, amounts, strict=True)]
    shares = [share / max(share.sum(), LEAST_PIECES) for share in shares]
    buckets = [bucket[telling[bucket]] for bucket in buckets]
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-0.01, 0.01, (DIMENSIONS, BUCKETS)).astype(np.float32)
    embeddings[0] += log_odds
    weights = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    weights[0] = -5, 5
    parts = embeddings, weights, np.zeros(2, np.float32)
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, -(-len(order) // BATCH)):
            embeddings, weights, bias = parts
            bucket = np.concatenate([buckets[i] for i in batch])
            share = np.concatenate([shares[i] for i in batch])
            text = np.repeat(np.arange(len(batch)), [len(buckets[i]) for i in batch])
            average = np.stack([np.bincount(text, share * e[bucket], len(batch)) for e in embeddings], axis=1)
            scores = average @ weights + bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = error @ weights.T
            of_embeddings = np.stack([np.bincount(bucket, share * b[text], BUCKETS) for b in back.T])
            slopes = of_embeddings, average.T @ error, error.sum(axis=0)
            step += 1
            for p, m, s, slope, pace in zip(parts, means, squares, slopes, (1, 10, 10), strict=True):  # Adam
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                p -= STEP * (1 - epoch / EPOCHS) * pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    embeddings, weights, bias = parts
    return Model(np.where(telling, (weights[:, 1] - weights[:, 0]) @ embeddings, 0), telling, float(bias[1] - bias[0]))


def train(labelled: DataFrame) -> Model:
    """Fit the model on rows of ``toxic`` (0 or 1) and ``text``."""
    rows = labelled.select("toxic", "text").mapInArrow(_bags, "toxic int, buckets binary, amounts binary").toArrow()
    bags = [[np.frombuffer(x.as_buffer(), kind) for x in rows.column(c)] for c, kind in ((1, "<i4"), (2, "<f4"))]
    return fit(rows.column(0).to_numpy(), *bags)


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row."""
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.telling, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, telling, bias = shared.value
        for rows, texts in slices(batches):
            found = find_pieces(texts)
            sums, counts = (np.append(0.0, np.cumsum(x[found.bucket], dtype=np.float64)) for x in (weights, telling))
            size = np.maximum(found.totals(np.diff(counts[found.first])), LEAST_PIECES)
            average = found.totals(np.diff(sums[found.first])) / size
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(1 / (1 + np.exp(-average - bias)))], ["doc_id", "score"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_type}, score double")


def training_sample(documents: DataFrame, labels: DataFrame, most: tuple[int, int] = MOST_LABELLED) -> DataFrame:
    """``toxic, text`` of at most so many documents of each label, picked by a hash of ``doc_id``."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("toxic") == label).orderBy(*by_hash).limit(n) for label, n in enumerate(most)]
    return documents.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").select("toxic", "text")


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, kept from training to measure the scores."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the labelled ones that are not held out."""
    documents, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    scores = score_texts(documents, train(training_sample(documents, labels)))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
