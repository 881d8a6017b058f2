"""Select good texts by importance resampling.

Two generative models of hashed n-grams, one of good texts and one of the whole
corpus, give each document an importance weight: how much likelier it is among
good texts. Gumbel noise on the log-weights turns the top k into a weighted
sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pyrocast.llm.tables import keyed_texts, read_table, store
from pyrocast.llm.words import ALNUM, NOT_SPACE, Texts, mix, slices, split_words

#: Buckets of the n-gram counts, as a power of two.
BUCKET_BITS = 14
#: How much chance the sample has: 1 draws in proportion to the weights, near 0 takes the largest.
TEMPERATURE = 0.1
#: Labels used to fit, about; more of them are thinned out evenly. Their ids then fit in a broadcast.
MAX_LABELS = 200_000


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each document's words, punctuation marks and pairs of them, and each bucket's document.

    A pair of equal words counts as a repeat, whatever the word.
    """
    parts = [split_words(texts, members, lower=True) for members in (ALNUM, NOT_SPACE & ~ALNUM)]
    starts, tokens, rows = (np.concatenate(x) for x in zip(*[(w.starts, w.hashes, w.rows()) for w in parts]))
    order = np.argsort(starts, kind="stable")
    tokens, rows = tokens[order], rows[order]
    same = np.flatnonzero(rows[1:] == rows[:-1])
    first, second = tokens[same], tokens[same + 1]
    pairs = mix(np.where(first == second, np.uint64(1), first * np.uint64(3) + second))
    grams = np.concatenate([mix(tokens), pairs]) >> np.uint64(64 - BUCKET_BITS)
    return grams.astype(np.int64), np.concatenate([rows, rows[same]])


def ngram_model(texts: DataFrame) -> np.ndarray:
    """Log-probabilities of the buckets in a column ``text``, with one added to each count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, part in slices(batch):
                total += np.bincount(ngram_buckets(part)[0], minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(1 << BUCKET_BITS)
    counts[found["bucket"]] += found["n"]
    return np.log(counts / counts.sum())


def log_weights(rows: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the sum of the log-ratios of the n-grams in ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                grams, row = ngram_buckets(texts)
                weight = np.bincount(row, shared.value[grams], minlength=len(part)).astype(float)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(weight)], [*part.schema.names, "log_weight"])

    return rows.mapInArrow(weigh, StructType([*rows.schema, StructField("log_weight", DoubleType())]))


def _scale(weight: str) -> Column:
    """Log-weights grow with the text; this keeps their order and needs few steps for all of them."""
    return F.round(F.asinh(weight) * 20).cast("long")


@dataclass
class Sampler:
    """The log-ratios of the n-grams and the key that a sampled document exceeds (null: all are sampled)."""

    ratio: np.ndarray
    threshold: float | None
    temperature: float
    seed: int

    def key(self) -> Column:
        """The log-weight with a document's own Gumbel noise."""
        uniform = (F.pmod(F.xxhash64("id", F.lit(self.seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.col("log_weight") - self.temperature * F.log(-F.log(uniform))

    def kept(self) -> Column:
        return F.lit(True) if self.threshold is None else self.key() > self.threshold


def _best_cut(seen: pd.DataFrame) -> float | None:
    """The step that parts good from bad labels with the fewest errors, in the middle between its neighbours."""
    table = seen.pivot_table(index="step", columns="label", values="count", aggfunc="sum", fill_value=0)
    if set(table.columns) != {0, 1}:
        return None
    good, bad = (np.concatenate([[0], table[label].cumsum()]) for label in (1, 0))
    at = int((good - bad).argmin())
    steps = table.index.to_numpy(float)
    return float(np.concatenate([[steps[0]], (steps[1:] + steps[:-1]) / 2, [steps[-1] + 1]])[at])


def fit_sampler(source: DataFrame, labelled: DataFrame, temperature: float = TEMPERATURE, seed: int = 17) -> tuple[Sampler, DataFrame]:
    """Fit on ``id, text`` and the labelled texts; also returns the stored log-weight of every id."""
    labelled = store(labelled.filter("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")), "labelled-texts")
    # The cut must suit texts that the model of good texts has not seen, so a third of the labels only serves for that.
    counted = F.pmod(F.xxhash64("text"), F.lit(3)) > 0
    ratio = ngram_model(labelled.filter("label = 1").filter(counted)) - ngram_model(source)
    weights = store(log_weights(source, ratio).drop("text"), "log-weights")
    cut = _best_cut(log_weights(labelled.filter(~counted), ratio).groupBy(_scale("log_weight").alias("step"), "label").count().toPandas())
    sampler = Sampler(ratio, None, temperature, seed)
    if cut is not None:
        size = weights.agg(F.count("*").alias("all"), F.count_if(_scale("log_weight") < F.lit(cut)).alias("bad")).first()
        if size["bad"]:
            sampler.threshold = weights.agg(F.percentile_approx(sampler.key(), size["bad"] / size["all"], 100_000)).first()[0]
    return sampler, weights


def quality_sample(docs: DataFrame, labelled: DataFrame, temperature: float = TEMPERATURE, seed: int = 17,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Resample documents towards good texts (``id, log_weight, kept``), one row per input row.

    ``labelled`` holds ``text`` and ``label`` (1: good, 0: bad; others are left
    out). The sample has as many documents as weigh more than the weight that
    best parts good from bad labels. A null or empty text has weight 0. Rows
    that repeat an id share its noise. Without good and bad labels all are kept.
    """
    sampler, weights = fit_sampler(keyed_texts(docs, id_col, text_col), labelled, temperature, seed)
    return weights.withColumn("kept", sampler.kept())


def keep_good_texts(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that ``quality_sample`` keeps, with all their columns."""
    sampler, _ = fit_sampler(keyed_texts(docs, id_col, text_col), labelled)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.struct("*").alias("row"))
    return log_weights(rows, sampler.ratio).filter(sampler.kept()).select("row.*")


def labelled_texts(spark: SparkSession, data_dir: str, max_labels: int = MAX_LABELS) -> DataFrame:
    """Documents with a quality label, as ``text, label``, for about ``max_labels`` labels at most.

    Which labels are taken depends on the document's id only. Texts without a
    label are not shuffled.
    """
    labels = read_table(spark, data_dir, "labels").filter("quality in (0, 1)").select("doc_id", F.col("quality").alias("label")).distinct()
    share = min(1.0, max_labels / max(labels.count(), 1))
    taken = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("text", "label")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance weight and whether the sample keeps it."""
    sample = quality_sample(read_table(spark, data_dir, "documents"), labelled_texts(spark, data_dir))
    return sample.withColumnRenamed("id", "doc_id")
