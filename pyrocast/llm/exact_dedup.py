"""Exact deduplication with an extendible-hash index in shared files.

Texts are equal when they are identical after deleting ASCII white space. The
index is keyed by a 64-bit hash of the normalised text. Its directory starts
with one bucket and doubles, splitting overfull buckets by one more hash bit,
until each bucket holds a bounded number of rows. Every bucket has one owner
task. It chains the texts whose keys collide and compares their bytes, so equal
hashes alone never make two texts equal. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm.tables import keyed_texts, read_table, store

#: Rows that a bucket may hold before it is split. As many copies of one long text can meet in a task.
BUCKET_ROWS = 1_000
#: Buckets grow beyond that only where the directory, which every task holds, would get more than about 2 ** 21 slots.
MAX_BUCKETS = 1 << 18
#: More than any id's absolute value, so that length and id fit in one ordered number.
_ID_SPAN = "20000000000000000000"


def _slot(key: Column, depth: int) -> Column:
    """The ``depth`` leading bits of a key."""
    return F.call_function("shiftrightunsigned", key, F.lit(64 - depth)) if depth else F.lit(0).cast("long")


def bucket_directory(keys: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """The directory of an extendible-hash index over ``key``, of which ``n`` rows each are to be stored.

    Returns its entries, one ``slot`` for each of the ``2 ** depth`` values of
    the leading bits that occur, with the ``bucket`` it points to, and ``depth``.
    Several slots share a bucket that needed no split at the last doublings.
    Keys must be spread evenly, as hashes are: the directory stops doubling when
    a slot's mean is an eighth to a quarter of ``bucket_rows``, and a slot that
    several frequent keys share then stays a larger bucket.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    depth = (total // bucket_rows).bit_length() + 2
    slots = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.sum("n").alias("n"))
    # A bucket of depth d covers the slots that agree in their first d bits. The
    # first depth at which those hold few enough rows is where splitting stops.
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("local"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {depth} - local)"))
    sizes = levels.groupBy("local", "prefix").agg(F.sum("n").alias("size"))
    fits = levels.join(sizes, ["local", "prefix"]).filter((F.col("size") <= bucket_rows) | (F.col("local") == depth))
    local = fits.groupBy("slot").agg(F.min("local").alias("local"))
    bucket = F.expr(f"shiftleft(shiftright(slot, {depth} - local), {depth} - local)")
    return local.select("slot", bucket.alias("bucket")), depth


def _normal(text: Column) -> Column:
    return F.regexp_replace(text, r"[ \t-\r]+", "")


def text_digest(text: Column) -> Column:
    """The SHA-256 digest that texts share if they differ in white space only (null text: empty)."""
    return F.sha2(_normal(F.coalesce(text, F.lit(""))), 256)


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """For every row, the row of the same text that stays.

    Of equal texts the longest original stays (in code points), then the
    smallest id. Null counts as empty, and empty texts equal each other. Ids
    are whole numbers; rows that repeat an id and text count each in
    ``group_size`` and are all kept or all dropped, and a null id yields to any
    other. Returns ``id, keep_id, group_size, kept, text_sha256``.
    """
    texts = keyed_texts(docs, id_col, text_col).select(
        "id", F.length("text").alias("n_chars"), _normal(F.col("text")).alias("normal")).withColumn("key", F.xxhash64("normal"))
    probes = store(texts.select("id", "key", F.sha2("normal", 256).alias("text_sha256")), "text-keys")
    keys = store(probes.groupBy("key").agg(F.count("*").alias("n")), "text-key-counts")
    rows = keys.agg(F.sum("n")).first()[0] or 0
    capacity = max(bucket_rows, rows // MAX_BUCKETS)
    # No further bit splits the copies of one key. Where they alone overfill a bucket, they are dealt over
    # several parts. There are fewer such keys than buckets.
    large = keys.filter(F.col("n") > capacity).select("key", F.ceil(F.col("n") / capacity).alias("parts"))
    directory, depth = bucket_directory(keys.filter(F.col("n") <= capacity), capacity)

    part = F.coalesce(F.pmod(F.xxhash64("id", "n_chars"), F.col("parts")), F.lit(-1))
    placed = (texts.withColumn("slot", _slot(F.col("key"), depth)).join(F.broadcast(directory), "slot", "left")
              .join(F.broadcast(large), "key", "left")
              .select("id", "n_chars", "normal", "key", F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(F.col("key")).alias("bucket"),
                      part.alias("part")))
    # The longest text first, then the smallest id, as one number that a hash aggregate can keep.
    rank = (F.col("n_chars").cast("decimal(10,0)") * F.expr(f"{_ID_SPAN}BD")).cast("decimal(38,0)") - F.col("id").cast("decimal(20,0)")
    # A bucket's rows are in its owner's task by now, so grouping by the text itself compares bytes there.
    chains = placed.repartition("bucket", "part").groupBy("bucket", "part", "key", "normal").agg(
        F.max(rank.cast("decimal(38,0)")).alias("rank"), F.count("*").alias("group_size"))
    index = store(chains.select("key", F.sha2("normal", 256).alias("text_sha256"), "rank", "group_size"), "text-index")
    # The parts of a large key's chain come together without their texts.
    index = index.groupBy("key", "text_sha256").agg(F.max("rank").alias("rank"), F.sum("group_size").alias("group_size"))
    longest = F.round(F.col("rank") / F.expr(f"{_ID_SPAN}BD"), 0).cast("decimal(10,0)")
    keep_id = (longest * F.expr(f"{_ID_SPAN}BD")).cast("decimal(38,0)") - F.col("rank")
    return (probes.join(index.select("key", "text_sha256", keep_id.cast("long").alias("keep_id"), "group_size"), ["key", "text_sha256"])
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the documents table with the row that stands for its text."""
    return equal_texts(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
