"""Toxicity scores from two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models over whole words, counted on labelled documents: a word weighs by how many different words it follows, not by how often a few
texts repeat it. Expressions that a class has rarely or never seen fall back
to counts that the classes share. A document is as toxic as its most toxic
passage: the mean difference of the two log-likelihoods over a few words,
turned into a probability by logistic regression. (Over whole texts the mean
drowns a toxic remark in a long ordinary text.)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm.tables import keyed_texts, read_table, store
from pyrocast.llm.words import ALNUM, Texts, Words, mix, signed, slices, split_words

#: Labels used to fit, about; more of them are thinned out evenly. This bounds the vocabulary, which every task holds.
MAX_LABELS = 200_000
#: Words in a passage.
PASSAGE = 3
#: Words met in fewer places count as unseen, as is usual for n-gram models: most are names, numbers and slips.
MIN_PLACES = 2
#: What Kneser-Ney smoothing takes from every count.
DISCOUNT = 0.95
#: Scores and lengths are rounded to these steps before the regression, which makes its input small.
SCORE_STEP, LENGTH_STEP = 0.02, 0.5


def words_and_places(texts: Texts) -> tuple[Words, np.ndarray]:
    """The words of each document and a hash of each word with the one before it (its place)."""
    words = split_words(texts, ALNUM, lower=True)
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])[: len(words.hashes)]
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    return words, mix(before * np.uint64(3) + words.hashes)


@dataclass
class ClassModels:
    """In how many different places each word occurs, by class (row 0: ordinary, row 1: toxic).

    A place is the word before it, so repeating a phrase adds nothing. ``words``
    holds the sorted hashes of all known words; the last column of ``places``
    stands for words that neither class has.
    """

    words: np.ndarray
    places: np.ndarray

    def __post_init__(self):
        self.kinds = (self.places > 0).sum(1).astype(float)
        self.total = np.maximum(self.places.sum(1), 1).astype(float)

    def column(self, words: np.ndarray) -> np.ndarray:
        """Where ``places`` counts each word."""
        at = np.searchsorted(self.words, words)
        return np.where(np.append(self.words, np.uint64(0))[at] == words, at, len(self.words))

    def log_likelihood(self, column: np.ndarray, label: int) -> np.ndarray:
        """Log-probability of each word in one class."""
        seen = self.places[:, column]
        # The shared counts say in how many classes a word occurs, not how often, so
        # one class's favourite words do not become likely in the other.
        shared = (0.5 + (seen > 0).sum(0)) / (0.5 * self.places.shape[1] + self.kinds.sum())
        backoff = min(DISCOUNT * self.kinds[label] / self.total[label], 1.0) if self.kinds[label] else 1.0
        return np.log(np.maximum(seen[label] - DISCOUNT, 0) / self.total[label] + backoff * shared)

    def passage_scores(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Each document's highest mean log-ratio over a passage, and its number of words."""
        words, _ = words_and_places(texts)
        counts, column = np.diff(words.first), self.column(words.hashes)
        ratio = self.log_likelihood(column, 1) - self.log_likelihood(column, 0)
        total = np.concatenate([[0.0], np.cumsum(ratio)])
        row = words.rows()
        end = np.minimum(np.arange(len(column)) + PASSAGE, words.first[row + 1])
        start = np.maximum(end - PASSAGE, words.first[row])
        score = np.zeros(len(counts))
        full = np.flatnonzero(counts)
        if len(full):
            score[full] = np.maximum.reduceat((total[end] - total[start]) / PASSAGE, words.first[full])
        return score, counts


def count_words(labelled: DataFrame) -> ClassModels:
    """Fit the models on ``text, label`` (0 or 1). Every row counts; two numbers per word of at least ``MIN_PLACES`` places reach the driver."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words, place = words_and_places(texts)
                label = part.column("label").to_numpy()[words.rows()].astype(np.uint64)
                # The last bit of a place tells its class.
                _, once = np.unique(place >> np.uint64(1) << np.uint64(1) | label, return_index=True)
                once = once[np.argsort(words.hashes[once])]
                yield pa.RecordBatch.from_arrays([pa.array(signed(words.hashes[once])), pa.array(signed(place[once] >> np.uint64(1) << np.uint64(1) | label[once]))], ["word", "place"])

    toxic = F.col("place").bitwiseAND(F.lit(1))
    counts = labelled.mapInArrow(places, "word long, place long").distinct().groupBy("word").agg(
        F.sum(1 - toxic).cast("float").alias("ordinary"), F.sum(toxic).cast("float").alias("toxic")
    ).filter(F.col("ordinary") + F.col("toxic") >= MIN_PLACES).toPandas()
    words = counts["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return ClassModels(words[order], np.concatenate([counts[["ordinary", "toxic"]].to_numpy(np.float32)[order].T, np.zeros((2, 1), np.float32)], axis=1))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method with a small ridge."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * beta
        beta = beta + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(beta)), slope)
    return beta


def _features(score: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(score)), score, np.log2(1.0 + words)], axis=1)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each text is toxic (``id, score``), one row per input row.

    ``labelled`` holds ``text`` and ``label``, 0 or 1; rows without a label are
    left out. Words are counted in two thirds of the labelled texts; the other
    third, which these counts have not seen,
    fits the regression. A text's part depends on its content alone. Null and
    empty texts get the score of no words. With labels of one kind only, or
    none, all scores are the share of toxic labels (0 without labels).
    """
    labelled = labelled.filter("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    context = docs.sparkSession.sparkContext
    counted = F.pmod(F.xxhash64("text"), F.lit(3)) > 0
    models = context.broadcast(count_words(labelled.filter(counted)))

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                label = part.column("label").to_numpy()
                score, words = models.value.passage_scores(texts)
                yield pa.RecordBatch.from_arrays([pa.array(np.round(score / SCORE_STEP).astype(np.int64)), pa.array(np.round(np.log2(1 + words) / LENGTH_STEP).astype(np.int64)), pa.array(label)], ["score", "length", "label"])

    seen = labelled.filter(~counted).mapInArrow(rounded, "score long, length long, label int").groupBy("score", "length", "label").count().toPandas()
    weight, label = seen["count"].to_numpy(float), seen["label"].to_numpy(float)
    share = float((weight * label).sum() / max(weight.sum(), 1))
    beta = None
    if 0 < share < 1:
        beta = _logistic(_features(seen["score"] * SCORE_STEP, 2 ** (seen["length"] * LENGTH_STEP) - 1), label, weight)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                score = np.full(len(part), share)
                if beta is not None:
                    score = 1 / (1 + np.exp(-np.clip(_features(*models.value.passage_scores(texts)) @ beta, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score)], ["id", "score"])

    source = keyed_texts(docs, id_col, text_col)
    return source.mapInArrow(scored, f"id {source.schema['id'].dataType.simpleString()}, score double")


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3, max_labels: int = MAX_LABELS) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of the ids; the rest is held out.

    About ``max_labels`` labels are used at most; which ones depends on the document's id only."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2

    labels = labels.filter((F.col("label").isin(0, 1)) & ~held_out("doc_id")).distinct()
    share = min(1.0, max_labels / max(labels.count(), 1))
    taken = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    labelled = docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("text", "label")
    return toxicity_scores(docs, store(labelled, "labelled-texts")).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
