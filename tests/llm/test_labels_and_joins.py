"""Labelled models over small tables, keys that leave most rows alone, odd capitals, long strings."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velocast.llm import chat_format, html_text, joins, quality, queries, secrets, tokens, toxicity

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int, toxic int"
PLAIN = "river stone cloud amber violet maple harbor lantern".split()


def labelled(spark, n):
    """Invented texts; those with an even id hold an insult made up for the test."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(PLAIN, k=30)) + (" grobblehead" * 2 if i % 2 == 0 else ""), "x") for i in range(n)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(n)], LABELS)


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.quality_scores])
def test_scores_of_small_and_odd_tables(spark, score):
    docs, labels = labelled(spark, 12)
    odd = spark.createDataFrame([(None, None, ""), (99, "", ""), (0, "river", ""), (0, "river", "")], DOCS)
    for texts, marks in [(docs.unionByName(odd), labels), (docs, labels.where("doc_id < 0")), (docs.limit(0), labels)]:
        rows = score(texts, marks).collect()
        assert len(rows) == texts.count()
        assert all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)


def test_toxic_texts_are_found_by_their_examples(spark):
    docs, labels = labelled(spark, 400)
    found = toxicity.score_toxicity(docs, labels).where("held_out").collect()
    assert found and all(r.predicted == 1 - r.doc_id % 2 for r in found)
    toxic = next(r for r in found if r.predicted)
    assert toxic.evidence and all(i % 2 == 0 for i in toxic.evidence)


def test_only_rows_with_a_key_need_a_join(spark):
    rows = spark.range(5000).withColumn("name", F.lit("x")).unionByName(spark.createDataFrame([(None, "none")], "id long, name string"))
    keys = spark.createDataFrame([(i,) for i in range(0, 900, 3)] + [(None,)], "id long")
    free, others = joins.split_by_key(rows, keys, "id")
    ids = {r.id for r in others.collect()}
    assert ids >= {r.id for r in keys.collect()} and len(ids) < 310
    assert free.count() + others.count() == 5001


def test_tokens_of_odd_capitals_equal_the_library():
    path = queries.word_tokenizer()
    library, encoder, rng = Tokenizer.from_file(path), tokens.WordEncoder(path), random.Random(8)
    parts = ["İ", "İYİ", "Σ", "ΟΔΟΣ", "é", "é", "ß", "²", "ab", "AB", "1", ".", "!", ",*", "'s", "’", "#", "̇", " ", "  ", "\n", "ŽÍ", "ﬁ", "中"]
    texts = ["İYİ.", "İ. x", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000))]
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [text for text, a, b in zip(texts, encoder.ids(texts), expected) if a != b] == []
    assert [text for text, a, b in zip(texts, encoder.words(texts), expected) if b"".join(a) != b] == []


def test_a_long_random_string_takes_little_time(spark):
    text = "".join(random.Random(1).choices("abcdefghijkmnpqrstuvwxyz23456789", k=20_000))
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    begin = time.time()
    spans = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert spans == {1: ["entropy"], 2: []} and time.time() - begin < 30


def test_roles_and_texts_made_of_marks_read_back():
    """Invented turns full of the template's own marks, also roles that end in a backslash."""
    rng, parts = random.Random(1), ["\\", "|", ": ", "###", "</turn>", "\n", "a", "### "]
    for _ in range(3000):
        turn = "".join(rng.choices(parts, k=rng.randint(0, 5))), "".join(rng.choices(parts, k=rng.randint(0, 6)))
        written = chat_format.write_turn(*turn) + chat_format.write_turn("user", "x")
        assert [read[:2] for read in chat_format.read_turns(written)] == [turn, ("user", "x")]


def test_the_header_of_a_site_is_no_text():
    body = "<p>The main text has quite a few more words than that.</p>"
    for page in ("<body><header>Name of the site</header>{}</body>", "<body><header>Name</header><div>{}</div><footer>end</footer></body>"):
        assert html_text.main_text(page.format(body), {}) == body[3:-4]
    inside = f"<body><header>Name</header><main><header><h1>Head</h1></header>{body}</main></body>"
    costs = html_text.learn_costs([f"<body><p>note</p><article><header><h1>Head</h1></header>{body}</article><p>note</p></body>"] * 5)
    assert html_text.main_text(inside, costs) == f"Head\n{body[3:-4]}"
