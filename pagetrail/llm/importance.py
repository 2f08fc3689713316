"""Quality classifier by importance resampling: documents are drawn from the
corpus in proportion to how much likelier their text is among trusted
documents than in the corpus as a whole.

Both likelihoods come from generative models over hashed n-grams: the share
of each bucket among the n-grams of the target texts and of all texts. The
Gumbel top-k trick draws without replacement: each document's log weight gets
random Gumbel noise, and the k highest stay."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.llm.arrow import in_batches, limit_text_batches
from pagetrail.llm.expressions import words
from pagetrail.sources.stored import keep, number_rows

BUCKETS = 10_000
#: At most so many labelled documents are read as examples of good text.
MAX_TARGETS = 20_000
#: A log weight is the mean log ratio of a text's n-grams, as if it had so many more
#: that say nothing. So chance counts less in short texts, at no length abruptly.
NEUTRAL_NGRAMS = 20
#: Unless the caller says how many to draw, it is the number of documents with at
#: least this log weight. Weights are scaled so that it falls where labelled
#: documents that the target's model did not learn from are told apart best.
MIN_LOG_WEIGHT = -20.0
#: The scale with fewer good or bad examples than ``MIN_EXAMPLES``.
PLAIN_SCALE, MIN_EXAMPLES = 100.0, 5
#: One in so many good examples is held out from the target's model.
HELD_OUT = 4

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def ngram_buckets(text: str) -> np.ndarray:
    """The buckets of a text's words, runs of signs, and pairs of neighbours. A
    token that follows itself counts as the same pair whatever the token, so
    that stuttering texts stand out."""
    single = np.fromiter(map(crc32, map(str.encode, _TOKEN.findall(text))), np.uint64)
    first, second = single[:-1], single[1:]
    pairs = np.where(first == second, np.uint64(0), first * np.uint64(1_000_003) + second + np.uint64(1))
    return np.concatenate([single, pairs]).astype(np.uint64) % np.uint64(BUCKETS)


def target_documents(labels: DataFrame, limit: int = MAX_TARGETS) -> DataFrame:
    """Ids of up to ``limit`` documents labelled as good (``quality`` 1), the same
    ones each time."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def split_labels(labels: DataFrame, limit: int = MAX_TARGETS) -> tuple[DataFrame, DataFrame]:
    """Ids of the documents that the target's model learns from, and
    ``(doc_id, good)`` of labelled documents held out from it."""
    good = target_documents(labels, limit).withColumn(
        "place", F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id")))
    held_out = F.col("place") % HELD_OUT == 0
    bad = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("best")).where("best = 0")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (good.where(~held_out).select("doc_id"),
            good.where(held_out).select("doc_id", F.lit(True).alias("good")).union(bad.select("doc_id", F.lit(False))))


def log_ratios(documents: DataFrame, targets: DataFrame) -> np.ndarray:
    """For each bucket the log of its share in target texts over its share in all
    texts, from counts over the whole corpus. All are 0 without targets.

    Copies of a text count once: a large group of them with few labels would
    make its own n-grams look unlike the target."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64()), ("n_target", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"].to_pylist()):
                counts = np.bincount(ngram_buckets(text.as_py() or "").astype(np.int64), minlength=BUCKETS)
                n[0] += counts
                if target:
                    n[1] += counts
        yield from in_batches(zip(range(BUCKETS), *n.tolist()), schema)

    marked = (documents.select("doc_id", "text")
              .join(F.broadcast(targets.withColumn("target", F.lit(True))), "doc_id", "left")
              .groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("target").alias("target"))
              .select("text", "target"))
    # The number of buckets bounds what the driver receives.
    counts = (marked.mapInArrow(count, "bucket int, n long, n_target long")
              .groupBy("bucket").agg(F.sum("n"), F.sum("n_target")).toPandas().sort_values("bucket").to_numpy().T)
    if counts.shape[1] == 0 or counts[2].sum() == 0:
        return np.zeros(BUCKETS)
    share = (counts[1:] + 1) / (counts[1:].sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(share[1]) - np.log(share[0])


def best_cut(good: np.ndarray, bad: np.ndarray) -> float | None:
    """The mean below 0 that best tells good from bad, given how many of each have a
    mean of -2.00, -1.99 and so on; the middle one of equally good cuts, or None
    with too few examples."""
    if min(good.sum(), bad.sum()) < MIN_EXAMPLES:
        return None
    right = np.cumsum(bad)[:-1] / bad.sum() - np.cumsum(good)[:-1] / good.sum()
    best = np.flatnonzero(np.isclose(right[:199], right[:199].max()))
    return (best[len(best) // 2] - 199) / 100


def mean_ratio(text: Column, ratios: np.ndarray) -> Column:
    """The mean log ratio of a text's n-grams, with ``NEUTRAL_NGRAMS`` more of 0."""
    def mean(texts: pa.Array) -> pa.Array:
        found = (ratios[ngram_buckets(t.as_py() or "")] for t in texts)
        return pa.array([float(r.sum()) / (len(r) + NEUTRAL_NGRAMS) for r in found], pa.float64())

    return F.arrow_udf(mean, "double")(text)


def fit_scale(documents: DataFrame, held_out: DataFrame, ratios: np.ndarray) -> float:
    """What turns mean log ratios into log weights."""
    place = F.greatest(F.least(F.floor(100 * mean_ratio(F.col("text"), ratios)), F.lit(0)), F.lit(-200)) + 200
    measured = documents.select("doc_id", "text").join(F.broadcast(held_out), "doc_id").select("good", place.alias("place"))
    counts = np.zeros((2, 201))
    for good, at, n in measured.groupBy("good", "place").count().collect():
        counts[int(good), at] = n
    cut = best_cut(counts[1], counts[0])
    return MIN_LOG_WEIGHT / cut if cut else PLAIN_SCALE


def gumbel(*key: Column | str, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def _draw(documents: DataFrame, labels: DataFrame, number: int | None, seed: int) -> tuple[DataFrame, Column, Column]:
    """Every document's weight and score, the score as an expression over the
    documents, and what a kept document's score must reach."""
    limit_text_batches(documents.sparkSession)
    targets, held_out = split_labels(labels)
    ratios = log_ratios(documents, targets)
    weight = fit_scale(documents, held_out, ratios) * mean_ratio(F.col("text"), ratios)
    noise = gumbel("doc_id", F.xxhash64("text"), seed=seed)
    scored = keep(documents.select("doc_id", weight.alias("log_weight"), noise.alias("noise"))
                  .withColumn("score", F.col("log_weight") + F.col("noise")).drop("noise"), "importance")
    drawn = scored.where(F.col("log_weight") >= MIN_LOG_WEIGHT).count() if number is None else min(number, scored.count())
    last = (number_rows(scored.select("score"), F.desc("score")).where(F.col("position") == drawn - 1).first()
            if drawn else None)
    return scored, weight + noise, F.lit(last["score"] if last else float("inf"))


def resample(documents: DataFrame, labels: DataFrame, number: int | None = None, seed: int = 0) -> DataFrame:
    """Draw ``number`` documents by importance: ``(doc_id, log_weight, score, kept)``,
    where ``score`` is the weight with noise. By default all are drawn that are not
    clearly unlike the target (``MIN_LOG_WEIGHT``).

    Documents that tie with the last one drawn are kept too, so rows that
    repeat share their verdict. A null or empty text has weight 0. Without labels
    all weights are 0, and by default nothing is dropped."""
    scored, _, least = _draw(documents, labels, number, seed)
    return scored.withColumn("kept", F.col("score") >= least)


def keep_drawn(documents: DataFrame, labels: DataFrame, number: int | None = None, seed: int = 0) -> DataFrame:
    """The documents drawn, with all their columns. Scores are computed again
    while the documents are read, which costs less than moving the texts to
    meet a list of verdicts."""
    _, score, least = _draw(documents, labels, number, seed)
    return documents.select(F.struct("*").alias("doc"), score.alias("score")).where(F.col("score") >= least).select("doc.*")


def held_out_accuracy(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How well the draw agrees with a third of the labels when it knows only the
    others: ``(short, quality, n, n_right)``, where texts of up to 50 words are
    short."""
    tested = F.pmod(F.xxhash64("doc_id", F.lit("tested")), F.lit(3)) == 0
    verdicts = resample(documents, labels.where(~tested)).select("doc_id", "kept").distinct()
    lengths = documents.select("doc_id", (F.size(words(F.coalesce("text", F.lit("")))) <= 50).alias("short")).distinct()
    return (labels.where(tested).select("doc_id", "quality").distinct().join(verdicts, "doc_id").join(lengths, "doc_id")
            .groupBy("short", "quality")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("kept") == (F.col("quality") == 1)).alias("n_right")))
