"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written before the next begins, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm import decontaminate, exact_dedup, near_duplicates, packing, quality
from pyrocast.llm.tables import read_table, store


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that look unlike those labelled as good."""
    return quality.keep_good_texts(docs, quality.labelled_texts(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that differ in white space only.

    Ids may be null or repeated, so a row is known by its id and text together.
    """
    owner = F.coalesce("id", F.lit(-1)).alias("owner")
    kept = exact_dedup.equal_texts(docs).filter("kept").select(owner, "text_sha256")
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"), exact_dedup.text_digest(docs["text"]).alias("text_sha256"))
    # A merge join moves texts in the same way at every size of corpus.
    stay = rows.select("row", owner, "text_sha256").join(kept.hint("merge"), ["owner", "text_sha256"], "left_semi")
    return stay.dropDuplicates(["owner", "text_sha256"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Equal texts are gone by now, so a text's hash tells rows apart, also those
    whose id is null or repeated.
    """
    rows = docs.select(F.struct("*").alias("row"), docs["text"].alias("text"), F.xxhash64(docs["text"]).alias("text_id"))
    kept = near_duplicates.linked_texts(rows, id_col="text_id").filter("id = component_id").select(F.col("id").alias("text_id"))
    return rows.select("row", "text_id").join(kept.hint("merge"), "text_id", "left_semi").select("row.*")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that are mostly such passages."""
    clean = decontaminate.remove_benchmarks(docs, read_table(spark, data_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and place it in 1024-token sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
