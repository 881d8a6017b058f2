"""Page text with and without telling wrappers, exact messages on small trees, and odd pages."""

import itertools
import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from pyrocast.llm import main_text
from pyrocast.llm.labelled_pages import labelled_pages


PLAIN = "This page has no markup at all & tells its short story in one plain sentence. Then it ends."


@pytest.fixture(scope="module")
def model():
    return main_text.train_content_model(labelled_pages())


@pytest.mark.parametrize("wrapper", ["", "div", "section", "main"])
def test_text_does_not_depend_on_the_article_element(spark, sf_mid, model, wrapper):
    pages = [r["html"] for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect() if r["html"]]
    for html in pages:
        other = re.sub(r"<article[^>]*>", f"<{wrapper}>" if wrapper else "", html).replace("</article>", f"</{wrapper}>" if wrapper else "")
        assert model.main_text(other) == model.main_text(html) != ""


def test_messages_equal_enumeration():
    rng = random.Random(1)
    for n in (1, 2, 5, 8):
        parents = [-1] + [rng.randrange(i) for i in range(1, n)]
        score, pair = [rng.gauss(0, 2) for _ in range(n)], [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]
        total, content = 0.0, [0.0] * n
        for states in itertools.product((0, 1), repeat=n):
            weight = math.exp(sum(s * x for s, x in zip(states, score)) + sum(pair[states[parents[i]]][states[i]] for i in range(1, n)))
            total += weight
            content = [c + weight * s for c, s in zip(content, states)]
        found, _ = main_text.marginals(parents, score, pair)
        assert all(abs(f - c / total) < 1e-9 for f, c in zip(found, content))


def test_deep_pages_take_seconds(model):
    start = time.time()
    text = model.main_text("<div>" * 50_000 + "<p>deep down</x>" * 50_000)
    assert time.time() - start < 30 and set(text.split("\n")) == {"deep down"}


def test_odd_rows(spark, model):
    page = "<body><nav><a href='/'>Home</a></nav><p>A story &amp; more of it,\n told at length.</p><footer>Contact</footer>"
    rows = [(1, "a", page), (1, "a", page), (None, None, page), (2, "b", None), (3, "c", ""), (4, "d", PLAIN), (5, "e", "<svg/><p>" + "word " * 200_000)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("x")).withColumn("n_chars", F.lit(1))
    got = main_text.extract_main_text(df, model).collect()
    assert len(got) == 7 and all(r["n_chars"] == len(r["text"]) for r in got)
    by_id = {r["page_id"]: r["text"] for r in got}
    assert by_id[1] == by_id[None] == "A story & more of it, told at length."
    assert by_id[2] == by_id[3] == "" and by_id[4] == PLAIN and by_id[5].count("word") == 200_000
    assert main_text.extract_main_text(df.limit(0), model).count() == 0
