"""Quality rules for documents and for the hosts they come from.

A document fails on its own counts. A host fails when most of its documents
do: its failure rate is shrunk towards the rate of all hosts, so that a few
bad documents do not condemn a small host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.expressions import BLANK, let, words
from pagetrail.sources.stored import keep

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_HOST_RATE = 0.75
WINDOW = 3


def repeated_words(w: Column, window: int = WINDOW) -> Column:
    """How many words of the array ``w`` lie in a run of ``window`` words that
    occurs twice or more in it, the first occurrence included.

    Runs are hashed and sorted with their places, so equal runs become
    neighbours; then the places covered are added up without counting an
    overlap twice."""
    places = F.when(F.size(w) < window, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.size(w) - window))
    runs = F.sort_array(F.transform(places, lambda i: F.struct(
        F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("run"), i.alias("at"))))

    def twice(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: F.coalesce(x["run"] == F.get(ordered, i - 1)["run"], F.lit(False))
                        | F.coalesce(x["run"] == F.get(ordered, i + 1)["run"], F.lit(False)))

    starts = F.sort_array(F.transform(let(runs, twice), lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["total"] + at + window - F.greatest(at, acc["end"])).alias("total"),
                                 (at + window).alias("end")),
        lambda acc: acc["total"])
    return covered.cast("long")


def count_text(text: Column) -> Column:
    """The counts that the rules use, as a struct: ``n_words``,
    ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with
    a word that equal an earlier line) and ``n_repeat_words``. A null text has
    no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.char_length(text) - F.regexp_count(text, F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def fails(counts: Column) -> Column:
    """Whether a document has too few words, or too many in repeated runs."""
    return ((counts["n_words"] < MIN_WORDS)
            | (counts["n_repeat_words"] * 100 > counts["n_words"] * int(100 * MAX_REPEATED)))


def host_rates(judged: DataFrame, host: str = "host", failed: str = "base_failed") -> DataFrame:
    """``(host, rate)``: each host's failure rate under a beta prior fitted to
    the rates of all hosts by their mean and variance. Documents without a
    host count as one host."""
    hosts = judged.groupBy(host).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(failed)).alias("bad"))
    share = F.col("bad") / F.col("n")
    mean, spread = hosts.agg(F.avg(share), F.var_pop(share)).first()
    mean = mean or 0.0
    weight = max(1.0, mean * (1 - mean) / max(spread or 0.0, 1e-6) - 1)
    return hosts.select(host, ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("rate"))


def _counted(documents: DataFrame) -> DataFrame:
    return keep(documents.select("doc_id", F.col("source").alias("host"), count_text(F.col("text")).alias("counts"))
                .withColumn("base_failed", fails(F.col("counts"))), "quality-counts")


def count_documents(documents: DataFrame) -> DataFrame:
    """Judge documents by their counts, then by their host (``source``):
    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, host_rate, kept)``."""
    counted = _counted(documents)
    rates = host_rates(counted).withColumnRenamed("host", "rated")
    return (counted.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
            .select("doc_id", "counts.*", "base_failed", F.col("rate").alias("host_rate"),
                    (~F.col("base_failed") & (F.col("rate") <= MAX_HOST_RATE)).alias("kept")))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass their own rules and their host's, with all their
    columns. Documents are counted again while they are read, and only the hosts
    that fail are stored to be joined: their table's size is then known, so
    texts aren't shuffled unless failing hosts are very many."""
    failing = keep(host_rates(_counted(documents)).where(F.col("rate") > MAX_HOST_RATE)
                   .select(F.col("host").alias("failing")), "failing-hosts")
    return (documents.select(F.struct("*").alias("doc"), F.col("source").alias("host"),
                             fails(count_text(F.col("text"))).alias("failed")).where(~F.col("failed"))
            .join(failing, F.col("host").eqNullSafe(F.col("failing")), "left_anti").select("doc.*"))
