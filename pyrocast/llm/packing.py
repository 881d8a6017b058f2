"""Pack tokenised documents into sequences of a fixed length with little padding.

How many pieces there are of each length decides the packing, so the plan is
made on that histogram alone (at most one number per length): a configuration
linear program, whose variables are ways to fill one sequence. It starts from a
greedy plan. As long as that is not near the program's bound, the simplex method
prices the lengths and a knapsack dynamic program finds better ways to fill a
sequence. The fractional solution is rounded down and the few pieces left over
are placed best-fit. Spark then gives every piece its place.
"""

from __future__ import annotations

import base64
import json
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.llm.tables import keyed_texts, read_table, store
from pyrocast.llm.words import slices

#: The vocabulary's file in ``TOKENIZER_DIR``.
RANK_FILE = "byte_bpe_50k.tiktoken"
#: How byte-level BPE cuts a text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The linear program is solved when its value is within this share of the lower bound.
GAP = 0.002
#: To the greedy plan, long pieces are worth more than their size, since short ones fit in later.
LONG_BONUS = 0.3
#: Rows that share one numbering group.
GROUP_ROWS = 100_000


def added_tokens(rank_file: str) -> dict[str, int]:
    """Tokens that stand for a whole string, such as an end mark, from the vocabulary's JSON file beside its rank file."""
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def load_encoder(ranks: bytes, added: dict[str, int]) -> Callable[[str], list[int]]:
    """A function from text to token ids, from the content of a rank file (token in base 64, then its id) and added tokens."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=PRETOKENS, mergeable_ranks=merges, special_tokens=added)
    return partial(encoding.encode, allowed_special="all")


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's token ids, with ``end_id`` appended, into pieces.

    A document of up to ``capacity`` ids is one piece. A longer one is cut so
    that all pieces but the first are full. A null or empty text is the end id
    alone. Repeated rows and ids, null ids included, are documents of their
    own. Returns ``id, piece, start, length, ids_crc32`` and, on request,
    the ``ids`` themselves. ``rank_file`` and the JSON file beside it are read
    once, by the driver.
    """
    added = added_tokens(rank_file)
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    source = keyed_texts(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        encode = load_encoder(ranks.value, added)
        for batch in batches:
            for part, _ in slices(batch):
                rows, places, ids = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    tokens = np.array([*encode(text), end_id], "<u4")
                    head = (len(tokens) - 1) % capacity + 1
                    for piece, end in enumerate(range(head, len(tokens) + 1, capacity)):
                        start = max(0, end - capacity) if piece else 0
                        rows.append(row)
                        places.append((piece, start, end - start, crc32(tokens[start:end].tobytes())))
                        if keep_ids:
                            ids.append(tokens[start:end].astype(np.int32))
                piece, start, length, crc = np.array(places, np.int64).T
                columns = [part.column("id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * keep_ids,
                                                 ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    return source.mapInArrow(cut, schema)


def _best_choices(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The unbounded knapsack: for every room, the best worth of a filling and a length in it (0: one place stays empty).

    ``prices`` holds those of lengths 1 to ``capacity``; lengths without a positive price are not used.
    """
    worth, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        total = worth[room - 1:: -1] + prices[:room]
        best = int(total.argmax())
        worth[room] = worth[room - 1]
        if prices[best] > 0 and total[best] > worth[room]:
            worth[room], choice[room] = total[best], best + 1
    return worth, choice


def _fillings(choice: np.ndarray, rooms: np.ndarray) -> np.ndarray:
    """How many pieces of each length (index + 1) fill each of the rooms best."""
    counts, rooms = np.zeros((len(rooms), len(choice)), np.int64), rooms.copy()
    while len(at := np.flatnonzero(rooms)):
        length = choice[rooms[at]]
        counts[at, length] += 1
        rooms[at] -= np.maximum(length, 1)
    return counts[:, 1:]


def _greedy_plan(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """One filling for each length, how often it is used (a fraction), and the order in which lengths run out.

    Every filling is used until a length runs out, which later ones do without.
    The fillings are therefore independent, as the simplex method needs them.
    """
    size = lengths / capacity
    prices, worth = np.zeros(capacity), size * (1 + LONG_BONUS * size)
    prices[lengths - 1] = worth
    fillings, times, left = np.zeros((len(lengths), len(lengths))), np.zeros(len(lengths)), wanted.astype(float)
    order = []
    for _ in lengths:
        filling = _fillings(_best_choices(prices, capacity)[1], np.array([capacity]))[0, lengths - 1]
        used = np.flatnonzero(filling)
        lasts = left[used] / filling[used]
        out = used[lasts.argmin()]
        fillings[out], times[out] = filling, lasts.min()
        left = np.maximum(left - times[out] * filling, 0)
        prices[lengths[out] - 1] = 0
        order.append(int(out))
    return fillings, times, order


def _product(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """``matrix @ vector`` on one thread: threads of the BLAS library can hang in a process that has forked, as Spark's has."""
    return np.einsum("ij,j->i", matrix, vector)


def _exchange(inverse: np.ndarray, change: np.ndarray, out: int) -> None:
    """Update an inverse after column ``out`` of its matrix gave way to one that is ``change`` in terms of the old columns."""
    row = inverse[out] / change[out]
    inverse -= np.outer(change, row)
    inverse[out] = row


def fractional_plan(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Fillings (pieces of each of ``lengths``), how often each is used, and a lower bound of the sequences needed.

    Together the fillings hold ``wanted`` pieces. Their number of sequences is
    within ``GAP`` of the bound, or the least there is.
    """
    fillings, times, order = _greedy_plan(lengths, wanted, capacity)
    bound = float(lengths @ wanted) / capacity
    if times.sum() <= bound * (1 + GAP):
        return fillings, times, bound
    # Amounts that differ a little keep the method from going round in circles.
    amounts = wanted * (1 + 1e-7 * np.random.default_rng(0).random(len(wanted)))
    inverse = np.eye(len(lengths))
    for out in order[::-1]:
        _exchange(inverse, _product(inverse, fillings[out]), out)
    times, found = np.maximum(_product(inverse, amounts), 0), fillings[:0]
    while times.sum() > bound * (1 + GAP):
        value = inverse.sum(0)
        gain = _product(found, value)
        if not len(gain) or gain.max() < 1 + GAP / 2:
            prices = np.zeros(capacity)
            prices[lengths - 1] = np.maximum(value, 0)
            worth, choice = _best_choices(prices, capacity)
            bound = max(bound, float(prices[lengths - 1] @ wanted) / worth[-1])
            # The best filling that holds a length, for every length.
            found = _fillings(choice, capacity - lengths)[:, lengths - 1] + np.eye(len(lengths))
            gain = _product(found, value)
            if gain.max() < 1 + 1e-9:
                break
        new = found[gain.argmax()]
        change = _product(inverse, new)
        lasts = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(lasts.argmin())
        fillings[out] = new
        _exchange(inverse, change, out)
        times = np.maximum(_product(inverse, amounts), 0)
    return fillings, times, bound


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence (pieces of each length), each with its number of sequences.

    Together they hold exactly the pieces of ``histogram``. The plan's size is
    bounded by the number of lengths, not by the number of pieces.
    """
    left = np.zeros(capacity, np.int64)
    for length, count in histogram.items():
        left[length - 1] = count
    plan = [({capacity: 1}, int(left[-1]))] if left[-1] else []
    left[-1] = 0
    # A length's only piece would just be rounded away.
    lengths = np.flatnonzero(left > 1) + 1
    if len(lengths):
        fillings, times, _ = fractional_plan(lengths, left[lengths - 1], capacity)
        for filling, often in zip(fillings.astype(np.int64), times):
            used = np.flatnonzero(filling)
            at = lengths[used] - 1
            if whole := min(int(often + 1e-3), int((left[at] // filling[used]).min())):
                plan.append(({int(i) + 1: int(n) for i, n in zip(at, filling[used])}, whole))
                left[at] -= filling[used] * whole
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Place what rounding left over, longest first, each into the fullest sequence with room."""
    rooms: list[tuple[int, int]] = []
    filled: list[dict[int, int]] = []
    for length in range(capacity, 0, -1):
        for _ in range(int(left[length - 1])):
            at = bisect_left(rooms, (length, -1))
            room, number = rooms.pop(at) if at < len(rooms) else (capacity, len(filled))
            if number == len(filled):
                filled.append({})
            filled[number][length] = filled[number].get(length, 0) + 1
            if room > length:
                insort(rooms, (room - length, number))
    return [(filling, 1) for filling in filled]


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids.

    Pieces of one length are interchangeable: they are numbered, and the plan
    says which numbers go where. ``pieces`` is read several times and should
    be stored. No pieces give no sequences.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequences = 0
    for filling, times in plan_sequences(histogram, capacity):
        offset = 0
        for length, each in sorted(filling.items(), reverse=True):
            first = taken.get(length, 0)
            places.setdefault(length, []).append((first, each, sequences, offset))
            taken[length] = first + each * times
            offset += each * length
        sequences += times
    plan = {length: np.array(rows, np.int64).T for length, rows in places.items()}

    groups = max(1, sum(histogram.values()) // GROUP_ROWS)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (grouped.groupBy("length", "group").count()
              .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    order = Window.partitionBy("length", "group").orderBy("id", "piece", "ids_crc32")
    numbered = (grouped.withColumn("number", F.row_number().over(order) - 1).join(firsts, ["length", "group"])
                .withColumn("number", F.col("number") + F.col("first")).select(*pieces.columns, "number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                first, each, base, start = plan[int(length)]
                at = np.searchsorted(first, numbers[rows], "right") - 1
                since = numbers[rows] - first[at]
                sequence[rows], offset[rows] = base[at] + since // each[at], start[at] + since % each[at] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return numbered.mapInArrow(place, ", ".join([*columns, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise, cut and pack whole documents (columns ``doc_id`` and ``text``).

    Each piece comes with its token ``ids``, ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, rank_file, capacity, end_id, keep_ids=True)
    pieces = store(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    # Most pieces are of one length, so the ids stay out of the numbering by length and join its result.
    placed = pack(pieces.drop("ids"), capacity)
    return placed.join(pieces.select("row", "ids").hint("merge"), "row").drop("row").withColumnRenamed("id", "doc_id")


def packed_corpus(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every piece of the documents table with its place in a 1024-token sequence and a checksum of its token ids.

    ``rank_file`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), rank_file).drop("ids")
