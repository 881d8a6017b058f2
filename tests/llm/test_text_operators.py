"""Text operators against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrocast.llm import (decontaminate, exact_dedup, labelled_pages, line_dedup, main_text, near_duplicates, packing, quality,
                          substring_dedup, token_counts, toxicity)

SPACE = r"[^\x20\x09-\x0D]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def random_texts(seed: int, alphabet: str, longest: int, count: int = 150) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    return [(0, None), (1, ""), (2, " \n ")] + [(i, " ".join(rng.choices(alphabet, k=rng.randint(0, longest)))) for i in range(3, count)]


def frame(spark, rows):
    """Documents with further columns whose names an operator might use itself."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("key", F.lit(None).cast("int"))


def test_pieces_hold_all_ids_and_sequences_have_no_gaps(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    docs = random_texts(1, "aé\n9", 90, 80)
    pieces = packing.token_pieces(frame(spark, docs), ranks, 16, keep_ids=True).persist()
    rows = packing.pack(pieces, 16).collect()
    with open(ranks, "rb") as f:
        encode = packing.load_encoder(f.read(), packing.added_tokens(ranks))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    for doc, text in docs:
        own = sorted(by_doc[doc], key=lambda r: r["piece"])
        assert sum((r["ids"] for r in own), []) == [*encode(text or ""), 2]
        assert all(r["length"] == 16 for r in own[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 16
    assert packing.pack(pieces.limit(0), 16).count() == 0


def test_packed_documents_hold_their_token_ids(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    texts = ["one two three " * 9, "four", "four", None]
    docs = spark.createDataFrame([(i // 2, text) for i, text in enumerate(texts)], "doc_id int, text string")
    with open(ranks, "rb") as f:
        encode = packing.load_encoder(f.read(), packing.added_tokens(ranks))
    rows = packing.pack_documents(docs, ranks, 64).collect()
    assert sorted(r["ids"] for r in rows) == sorted([*encode(text or ""), 2] for text in texts)
    assert all(r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)


def test_end_marks_within_texts_are_one_token(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    docs = spark.createDataFrame([(1, "a <|endoftext|> b")], "doc_id int, text string")
    assert packing.token_pieces(docs, ranks, keep_ids=True).first()["ids"] == [64, 220, 50256, 275, 2]


def test_packing_plan_is_close_to_the_bound():
    rng = random.Random(2)
    histogram = Counter(rng.randint(1, 127) for _ in range(20_000))
    plan = packing.plan_sequences(histogram, 128)
    placed = Counter()
    for filling, times in plan:
        assert sum(length * n for length, n in filling.items()) <= 128
        placed.update({length: n * times for length, n in filling.items()})
    assert placed == histogram
    assert sum(times for _, times in plan) <= 1.01 * sum(length * n for length, n in histogram.items()) / 128


def test_packing_plan_of_two_lengths_wastes_no_sequence():
    plan = packing.plan_sequences({520: 10_000, 256: 10_000}, 1024)
    assert plan == [({256: 1, 520: 1}, 10_000)]


def test_packing_plan_of_frequent_lengths_is_close_to_the_bound():
    histogram = Counter({length: 40 + length % 7 for length in range(1, 128)}) + Counter({65: 9_000, 32: 9_000})
    lengths = np.array(sorted(histogram))
    _, times, bound = packing.fractional_plan(lengths, np.array([histogram[n] for n in lengths.tolist()]), 128)
    assert times.sum() <= (1 + packing.GAP) * bound * (1 + 1e-6)
    assert sum(times for _, times in packing.plan_sequences(histogram, 128)) <= 1.01 * bound


@pytest.mark.parametrize("bucket_rows", [5, 1_000])
def test_equal_texts(spark, bucket_rows):
    docs = random_texts(3, "ab", 4) + [(500, "a  b"), (501, "a   b"), (499, "a\t\tb ")]
    groups: dict[str, list[tuple[int, int]]] = {}
    for doc, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    expected = {doc: (min(g)[1], len(g)) for g in groups.values() for _, doc in g}
    rows = exact_dedup.equal_texts(frame(spark, docs), bucket_rows=bucket_rows).collect()
    assert {r["id"]: (r["keep_id"], r["group_size"]) for r in rows} == expected
    assert exact_dedup.equal_texts(frame(spark, docs).limit(0)).count() == 0


def test_buckets_split_until_their_rows_fit(spark):
    rng = random.Random(5)
    keys = {rng.getrandbits(64) - (1 << 63): rng.randint(1, 4) for _ in range(2_000)}
    directory, depth = exact_dedup.bucket_directory(spark.createDataFrame(list(keys.items()), "key long, n long"), 100)
    bucket_of = {r["slot"]: r["bucket"] for r in directory.collect()}
    sizes: Counter[int] = Counter()
    for key, n in keys.items():
        sizes[bucket_of[(key % (1 << 64)) >> (64 - depth)]] += n
    assert max(sizes.values()) <= 100 and len(sizes) < len(bucket_of)


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_near_duplicate_components(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(7)
    base = [rng.choices("abcdefgh", k=rng.randint(3, 60)) for _ in range(15)]
    docs = random_texts(4, "aB", 3, 12) + [(i, " ".join(x if rng.random() > 0.02 else "Z" for x in rng.choice(base))) for i in range(12, 200)]
    sets = {}
    for doc, text in docs:
        words = re.findall(SPACE, lower(text or ""))
        sets[doc] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    rows = near_duplicates.linked_texts(frame(spark, docs)).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {doc: (len(sets[doc]), root[doc]) for doc in sets}


def test_common_lines(spark):
    rng = random.Random(5)
    docs = [(0, None), (1, "")] + [(i, "\n".join(rng.choices(["a", " A\t", "b c", "", "é", "x\r"], k=rng.randint(1, 5))) + f"\n{i}") for i in range(2, 60)]
    key = lambda line: lower(line.strip(" \t\n\r\x0b\x0c"))
    seen = Counter(k for _, text in docs for k in {key(x) for x in (text or "").split("\n")})
    rows = {r["id"]: r for r in line_dedup.drop_common_lines(frame(spark, docs), 20).collect()}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 20]
        assert (rows[doc]["text"], rows[doc]["n_lines"], rows[doc]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


@pytest.mark.parametrize("size", [1, 2, 7])
def test_repeated_passages(spark, size):
    docs = random_texts(6, "ab", 25)
    first: dict[tuple, int] = {}
    words = {doc: re.findall(SPACE, text or "") for doc, text in docs}
    for doc, own in words.items():
        for i in range(len(own) - size + 1):
            first.setdefault(tuple(own[i: i + size]), doc)
    for r in substring_dedup.remove_repeats(frame(spark, docs), size).collect():
        own = words[r["id"]]
        gone = {j for i in range(len(own) - size + 1) if first[tuple(own[i: i + size])] < r["id"] for j in range(i, i + size)}
        assert (r["text"], r["n_removed"]) == (" ".join(w for i, w in enumerate(own) if i not in gone), len(gone))


@pytest.mark.parametrize("window", [3, 6])
def test_benchmark_spans(spark, window):
    docs, items = random_texts(8, "aBcé,", 40), random_texts(9, "abcé", 9, 14)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    grams: dict[tuple, set[str]] = {}
    for item, text in items:
        own = split(text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            grams.setdefault(tuple(own[i: i + window]), set()).add(str(item))
    rows = decontaminate.benchmark_spans(frame(spark, docs), spark.createDataFrame(items, "item_id int, text string"), window).collect()
    for r, text in ((r, dict(docs)[r["id"]]) for r in rows):
        own, hit, found = split(text), set(), set()
        for i in range(len(own)):
            for n in range(1, window + 1):
                if i + n <= len(own) and (names := grams.get(tuple(own[i: i + n]))):
                    hit |= set(range(i, i + n))
                    found |= names
        assert {w for s in r["spans"] for w in range(s["first"], s["last"] + 1)} == hit
        assert r["items"] == sorted(found)


def test_benchmark_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this, one two three! And this."), (2, "one two three"), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([(1, "One two three")], "item_id int, text string")
    assert {r["doc_id"]: r["text"] for r in decontaminate.remove_benchmarks(docs, items, 3).collect()} == {1: "Keep this, ! And this.", 3: None}


@pytest.mark.parametrize("part_words", [1_000_000, 4])
def test_benchmarks_in_several_parts_count_together(spark, monkeypatch, part_words):
    monkeypatch.setattr(decontaminate, "PART_WORDS", part_words)
    items = spark.createDataFrame([(1, "a b c d"), (2, "c d e f"), (3, "p q r")], "item_id int, text string")
    texts = [(1, "a b c d 1 2 3 p q r 4 5"), (1, "1 2 3 4 5 6 7 a b c d e f 8"), (None, "p q r 1 2 3"), (None, "x"), (2, None)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    rows = decontaminate.benchmark_spans(docs, items, 3).collect()
    assert sorted((r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in rows) == [
        (0, [], []), (1, [], []), (6, [(0, 2)], ["3"]), (12, [(0, 3), (7, 9)], ["1", "3"]), (14, [(7, 12)], ["1", "2"])]
    kept = decontaminate.remove_benchmarks(docs, items, 3).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted(
        [(1, "1 2 3 4 5 6 7  8"), (None, " 1 2 3"), (None, "x"), (2, None)], key=str)


def test_piece_counts_are_greedy():
    rng = random.Random(1)
    for _ in range(100):
        vocabulary = {tuple(rng.choices((97, 98, token_counts.END), k=rng.randint(1, 5))) for _ in range(12)}
        counter = token_counts.PieceCounter(list(vocabulary))
        for word in (bytes(rng.choices((97, 98), k=rng.randint(1, 9))) for _ in range(20)):
            rest, pieces = (*word, token_counts.END), 0
            while rest:
                size = next((n for n in range(len(rest), 0, -1) if rest[:n] in vocabulary), None)
                if size is None:
                    pieces, rest = 1, ()
                else:
                    pieces, rest = pieces + 1, rest[size:]
            assert counter.count(word) == pieces


def test_piece_counts_of_texts(spark):
    vocabulary = [*((b,) for b in range(token_counts.END + 1)), tuple("école".encode()) + (token_counts.END,), tuple(b"ab")]
    texts = [None, "", " \n", "ÉCOLE École", "abab, AB!?", "x" * 50_000, "été"] + [t for _, t in random_texts(8, "aBcÉ.", 6, 40)]
    docs = [(i % 45 or None, text) for i, text in enumerate(texts)]

    def count(text: str) -> tuple[int, int]:
        words = [w.encode() for w in re.findall(r"[0-9a-z\x80-\U0010ffff]+|[^0-9a-z\x80-\U0010ffff\s]+", text.lower())]
        pieces = 0
        for rest in ((*w, token_counts.END) for w in words):
            while rest:
                size = next(n for n in range(min(len(rest), 8), 0, -1) if rest[:n] in known)
                pieces, rest = pieces + 1, rest[size:]
        return len(words), pieces

    known = set(vocabulary)
    got = token_counts.piece_counts(frame(spark, docs), vocabulary)
    assert Counter((r["id"], r["n_words"], r["n_tokens"]) for r in got.collect()) == Counter((i, *count(t or "")) for i, t in docs)
    assert token_counts.piece_counts(frame(spark, docs).limit(0), vocabulary).count() == 0


def test_main_text():
    model = main_text.train_content_model(labelled_pages.labelled_pages(120))
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/x">menu</a></li></ul></nav><article><h1>Head &amp; more</h1>'
            '<p>First  line<br><p><b>second</b> one</article><div class="comments"><p>I disagree.</p></div><footer>&copy; us</footer>')
    assert model.main_text(page) == "Head & more\nFirst line\nsecond one"
    assert model.main_text("") == ""
    assert model.main_text(page.replace("</head>", "")) == "Head & more\nFirst line\nsecond one"
    assert model.main_text(page.replace("</head><body>", "")) == "Head & more\nFirst line\nsecond one"
    assert model.main_text(page.replace("<h1>", '<svg class="icon"/><h1>')) == "Head & more\nFirst line\nsecond one"


def test_labels_of_held_out_texts_are_found(spark):
    rng = random.Random(11)
    plain, marked = [f"w{i}" for i in range(40)], ["zork", "blarg"]
    rows = [(i, " ".join(rng.choices(plain, k=30) + (rng.choices(marked, k=3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    known, unknown = docs.filter("doc_id < 400"), docs.filter("doc_id >= 400")
    for r in toxicity.toxicity_scores(unknown, known).collect():
        assert (r["score"] > 0.5) == (r["id"] % 4 == 0)
    sample = quality.quality_sample(docs, known.withColumn("label", 1 - F.col("label"))).filter("id >= 400")
    kept = {r["id"]: r["kept"] for r in sample.collect()}
    assert np.mean([kept[i] == (i % 4 != 0) for i in kept]) > 0.95
    assert quality.quality_sample(unknown, known.limit(0)).filter("kept").count() == unknown.count()
