"""The toxicity models against a plain Kneser-Ney count, on made-up texts, and on held-out labels."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pyrocast.llm import toxicity
from pyrocast.llm.words import slices


def _texts(n=300):
    rng = random.Random(7)
    common, rude = [f"w{i}" for i in range(60)], ["grumble", "Snarl", "pfui"]
    rows = []
    for i in range(n):
        words = [rng.choice(common) for _ in range(rng.randint(0, 40))]
        if i % 4 == 0:
            words[len(words) // 2:len(words) // 2] = rng.sample(rude, 2)
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_likelihoods_equal_plain_counts(spark):
    rows = _texts() + [("w1 onlyonce w2", 0)]
    model = toxicity.count_words(spark.createDataFrame(rows, "text string, label int").repartition(5))
    places = [defaultdict(set), defaultdict(set)]
    for text, label in rows:
        words = [""] + re.findall(r"[0-9a-z]+", text.lower())
        for before, word in zip(words, words[1:]):
            places[label][word].add(before)
    for word in set(places[0]) | set(places[1]):
        if sum(len(p.get(word, ())) for p in places) < toxicity.MIN_PLACES:
            for p in places:
                p.pop(word, None)
    kinds, totals = [len(p) for p in places], [sum(map(len, p.values())) for p in places]
    known = set(places[0]) | set(places[1])

    def log_likelihood(word, label):
        shared = (0.5 + sum(word in p for p in places)) / (0.5 * (len(known) + 1) + sum(kinds))
        own = max(len(places[label][word]) - toxicity.DISCOUNT, 0) if word in places[label] else 0
        return math.log(own / totals[label] + toxicity.DISCOUNT * kinds[label] / totals[label] * shared)

    texts = [t for t, _ in rows[:50]] + ["never seen words", "w1 onlyonce snarl", "", None]
    scores = np.concatenate([model.passage_scores(t)[0] for _, t in slices(pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())}))])
    for text, score in zip(texts, scores):
        ratio = [log_likelihood(w, 1) - log_likelihood(w, 0) for w in re.findall(r"[0-9a-z]+", (text or "").lower())]
        size = toxicity.PASSAGE
        want = max((sum(ratio[i:i + size]) for i in range(max(1, len(ratio) - size + 1))), default=0.0) / size
        assert abs(score - want) < 1e-4


def test_odd_rows_get_a_score(spark):
    rows = [(1, None), (1, ""), (None, "grumble snarl"), (2, "w1 " * 100_000), (3, "w1 grumble snarl w2"), (4, "w1 w2 w3")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("label", F.lit("x")).withColumn("score", F.lit(1))
    labelled = spark.createDataFrame(_texts() + [(None, 0), ("w1", None)], "text string, label int")
    got = toxicity.toxicity_scores(docs, labelled).collect()
    assert len(got) == 6 and all(0 <= r["score"] <= 1 for r in got)
    by_id = {r["id"]: r["score"] for r in got}
    assert by_id[3] > 0.5 > by_id[4]
    assert {r["score"] for r in toxicity.toxicity_scores(docs, labelled.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_scores(docs.limit(0), labelled).count() == 0


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic IS NOT NULL").select("doc_id", "toxic")
    r = toxicity.toxic_documents(spark, folder).filter("held_out").join(truth, "doc_id").agg(
        F.sum(F.col("predicted") * F.col("toxic")).alias("hit"), F.sum("predicted").alias("said"), F.sum("toxic").alias("toxic")).first()
    print("precision", r["hit"] / r["said"], "recall", r["hit"] / r["toxic"])
    assert r["hit"] >= 0.85 * r["said"] and r["hit"] >= 0.85 * r["toxic"]
