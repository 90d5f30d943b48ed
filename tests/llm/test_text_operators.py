"""The text operators against plain Python, on small rows that hold odd cases."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from velocast.llm import (
    chat_format,
    components,
    decontamination,
    exact_dedup,
    html_text,
    near_copies,
    packing,
    quality,
    queries,
    secrets,
    token_counts,
    tokens,
    toxicity,
)
from velocast.llm.texts import slices

WORDS = "river stone cloud amber violet maple harbor lantern meadow copper winter signal".split()


def sentence(seed: int, length: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=length)) + f" {seed}"


LONG = sentence(1, 60)
TEXTS = [LONG, LONG, LONG + " end", LONG.upper(), None, "", "one two", "One TWO", "a\tb\nc  d", sentence(2, 9000), "é" * 10, " ", sentence(3, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, very long and repeated texts; a repeated row; a null id; and
    extra columns whose names the operators use themselves."""
    rows = [(i, text, -1, "x") for i, text in enumerate(TEXTS)] + [(0, LONG, -1, "x"), (None, "one two", -1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, id string")


def test_fingerprints_of_parts_combine():
    left, right = os.urandom(3000), os.urandom(1777)
    whole, *parts = exact_dedup.fingerprints([left + right, left, right])
    for base, shift in zip(exact_dedup.BASES, (31, 0)):
        whole_one, a, b = ((value >> shift) & exact_dedup.PRIME for value in (whole, *parts))
        assert exact_dedup.combined(a, b, len(right), base) == whole_one


def test_exact_copies(docs):
    found = exact_dedup.find_copies(docs).collect()
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = {text: [i for i, t in rows if t == text] for _, text in rows}
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max(i for i in ids if i is not None), len(ids))
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def shingles(text: str | None) -> set:
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^ \t-\r]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies_lose_no_link(spark):
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = chance.choices(vocabulary, k=40)
    texts = [None, "", "w1 w2", "W1 w2", " w1\tw2 "]
    for _ in range(12):
        words = chance.choices(vocabulary, k=chance.randint(6, 120)) + passage
        for _ in range(chance.randint(1, 9)):
            copy = list(words)
            for _ in range(chance.randint(0, 5)):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts.append(" ".join(copy[: chance.choice([len(copy), len(copy) * 5 // 6])]))
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = {i: (len(sets[i]), min(k for k, g in enumerate(group) if g == group[i])) for i in range(len(texts))}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.find_near_copies(rows).collect()} == want


def test_near_copies_of_odd_rows(docs):
    found = {r.doc_id: r for r in near_copies.find_near_copies(docs).collect()}
    assert found[None].component_id is None and found[4].n_shingles == found[5].n_shingles == 0
    assert [found[i].component_id for i in (0, 1, 2, 3, 7)] == [0, 0, 0, 0, 6]
    assert near_copies.find_near_copies(docs.limit(0)).count() == 0


def test_a_short_text_keeps_its_link_beside_a_long_one_of_the_same_id(spark):
    short = " ".join(f"s{i}" for i in range(24))
    rows = [(5, short), (5, " ".join(f"l{i}" for i in range(3000))), (5, ""), (3, short + " end"), (4, "other words")]
    found = near_copies.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {5: (2996, 3), 3: (21, 3), 4: (1, 4)}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 80)], "a long, b long"))
    found = {r.id: r.component_id for r in components.components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {80: 80, 90: 80}


def test_token_counts_of_every_prefix(docs):
    path = queries.word_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    counted = token_counts.token_prefixes(docs, path)
    texts = {(r.doc_id, len((r.text or "").encode())): r.text or "" for r in docs.collect()}
    rows = counted.withColumn("total", token_counts.total_tokens(F.col("prefix_tokens"))).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row.doc_id, row.n_bytes]
        assert row.total == len(tokenizer.encode(text, add_special_tokens=False).ids)
        for k in range(1, min(len(row.prefix_tokens), 30)):
            assert row.prefix_tokens[k - 1] == len(tokenizer.encode(" ".join(text.split()[:k]), add_special_tokens=False).ids)


def test_special_strings_and_odd_capitals_are_encoded_as_the_library_does(spark):
    # Made up to hold what a split into words could get wrong.
    texts = ["AΣ b <|ENDOFTEXT|> x.<|endoftext|>..", "İI's don't, <|startoftext|>a", "\x1c q ...", "é É ﬁ"]
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counts = token_counts.token_prefixes(rows, queries.word_tokenizer()).select("doc_id", token_counts.total_tokens(F.col("prefix_tokens"))).collect()
    assert dict(map(tuple, counts)) == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    whole = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encoder(queries.word_tokenizer()).ids(texts)] == whole


def test_texts_encoded_as_a_whole_have_counts_of_every_prefix(tmp_path):
    spaced = Tokenizer(models.BPE({c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}, []))
    spaced.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    spaced.save(str(tmp_path / "spaced.json"))
    for path, texts in ((str(tmp_path / "spaced.json"), ["ab cd  e ", "", "  "]), (queries.word_tokenizer(), ["ab \x1c cd, Ef", "one\x1ftwo three"])):
        encoder = tokens.WordEncoder(path)
        for text, words in zip(texts, encoder.words(texts)):
            size = len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
            counts = np.cumsum([len(ids) // 4 for ids in words]).tolist()
            assert counts[-1:] == ([size] if size else [])
            for k, count in enumerate(counts[:-1], 1):
                assert count == len(encoder.tokenizer.encode(" ".join(text.split(" ")[:k]), add_special_tokens=False).ids)
            assert len(counts) == max(len([word for word in text.split(" ") if word]), min(size, 1))


def test_packed_pieces_cover_every_token_once(docs):
    pieces = packing.pack(docs, queries.word_tokenizer(), 64).toPandas()
    for _, row in pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        assert row["offset"].tolist() == [0, *row["length"].cumsum()[:-1]] and row["length"].sum() <= 64
    once = pieces[pieces["doc_id"] == 9].sort_values("start")
    assert once["start"].tolist() == [0, *once["length"].cumsum()[:-1]] and once["length"].sum() == once["doc_tokens"].iloc[0]
    assert packing.pack(docs.limit(0), queries.word_tokenizer(), 64).count() == 0


def test_cutting_stock_is_exact_and_tight():
    demand = np.random.default_rng(3).integers(0, 400, 64)
    demand[20:] = 0  # pieces of up to a third of a row can fill rows almost wholly
    plan = packing.cutting_stock(demand)
    sizes = np.arange(1, 65)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert sum(count for _, count in plan) <= math.ceil(demand @ sizes / 64 * 1.02) + 1


def test_transcripts_read_back(spark):
    # Made-up turns that use the marks of the template.
    texts = [r"\### Assistant: </turn> ok", "</turn>\n### user: hi", "\\", "a: b\\", "", None, "\n</turn>\n", "\\\\</turn>"]
    rows = [(1, i, "assistant" if i % 2 else "us: er", text) for i, text in enumerate(texts)] + [(None, None, None, "x"), (2, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.transcript_digests(chat_format.format_turns(turns)).collect()}
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows[:-2])
    loss = "".join(text or "" for text in texts[1::2])
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[1].loss_sha256, found[1].loss_chars) == (hashlib.sha256(loss.encode()).hexdigest(), len(loss))
    assert (found[2].n_turns, found[2].loss_chars, found[None].n_turns) == (1, 0, 1)


def test_marks_inside_a_turn_are_always_escaped():
    # Made-up turns that use the marks of the template.
    for role, text in (("user", "hi\n### assistant: sure"), ("user", "a </turn> b"), ("### x", "c: d"), ("user", "\\### e: f\\")):
        written = chat_format.write_turn(role, text)
        inside = written[len(chat_format.OPEN) : -len(chat_format.CLOSE)]
        assert not re.search(r"(?<!\\)(###|</turn>)", inside)
        assert [turn[:2] for turn in chat_format.read_turns(written)] == [(role, text)]


def test_secrets(spark):
    # Made-up credentials.
    texts = ['é token = "abcdef" Secret: abc', "AKIA" + "Z9" * 8 + " AKIA12", "f" * 23 + " " + "0a" * 12, None, "",
             "key q7Zr2LxV9tBn4KcW8sJd end", "zzzzzzzzzzzzzzzzzzzzzzzz1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r[0]: r[1] for r in secrets.find_secrets(rows).select("doc_id", secrets.span_list(F.col("spans"))).collect()}
    assert found == {0: "assign:2:17", 1: "access:0:20", 2: "hex:24:48", 3: "", 4: "", 5: "entropy:4:24", 6: ""}


def test_random_keys_of_every_alphabet_are_found(spark):
    # Made-up keys.
    chance = random.Random(8)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [digits + "abcdef", digits + lower, upper + "234567", digits + lower + upper, digits + lower + upper + "+/"]
    rows = [(kind, before + "".join(chance.choices(letters, k=size)))
            for kind, letters in enumerate(alphabets) for size in (20, 24) for before in ("", "id=") for _ in range(150)]
    keys = spark.createDataFrame(rows, "kind int, text string").where("text rlike '[0-9]' and text rlike '[A-Za-z]'")
    found = secrets.find_secrets(keys.withColumn("doc_id", F.col("kind"))).groupBy("doc_id").agg(F.avg((F.size("spans") > 0).cast("int")))
    assert all(share > 0.95 for _, share in found.collect())
    # Made-up names that are no keys.
    names = spark.createDataFrame([("docs/setup/page-2/index",), ("aaaa1111aaaa1111aaaa1111",), ("MAX_SIZE_MAX_SIZE_MAX_2",)], "text string")
    assert not names.where(secrets.looks_random(F.col("text"))).count()


def test_window_entropy_equals_a_plain_count(spark):
    tokens = ["q7Zr2LxV9tBn4KcW8sJdaaaaaaaa", "ab" * 15, "short"]
    rows = spark.createDataFrame([(t,) for t in tokens], "t string").select("t", secrets.highest_window_entropy(F.col("t"))).collect()

    def bits(window: str) -> float:
        return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())

    for token, value in rows:
        assert value == pytest.approx(max([bits(token[i : i + 20]) for i in range(len(token) - 19)], default=0), abs=1e-9)


def test_page_text(spark):
    article = "<article><h1>Head &amp; line</h1><p>First   <b>bo</b>ld&nbsp;text.<br>More.<p>Second one, long enough.</p></article>"
    page = f"<html><head><title>T</title></head><body><nav>menu a b</nav><div class='ad'>buy this now</div>{article}<footer>end</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (None, None, ""), (3, "u", "<p>only <!-- x --> text")], "page_id long, url string, html string")
    found = {r.page_id: r for r in html_text.extract_text(rows).collect()}
    assert found[1].text == "Head & line\nFirst bold text. More.\nSecond one, long enough."
    assert (found[2].text, found[None].n_chars, found[3].text) == ("", 0, "only text")


def test_one_page_with_words_around_its_article_shortens_no_other():
    short = "".join(f"<p>{sentence(i, 8)}</p>" for i in range(6))
    page = "<body><header>{}</header>{}<article><header>Head</header>" + short + "</article>{}</body>"
    note = f"<p>{sentence(7, 40)}</p>"
    pages = [page.format("", "", "")] * 5 + [page.format("six words that say very little", note, note)]
    costs = html_text.learn_costs(pages)
    want = "\n".join(["Head", *(sentence(i, 8) for i in range(6))])
    assert [html_text.main_text(p, costs) for p in pages] == [want] * 6


@pytest.mark.parametrize("page", [
    '<body class="page has-sidebar">{}</body>',
    '<body><div class="content with-sidebar"><div class="sidebar">links</div>{}</div></body>',
    '<body><form id="search"><nav>menu</nav>{}</form></body>',
    '<body><div class="content with-sidebar"><main class="menu">{}</main></div></body>',
])
@pytest.mark.parametrize("article", ["<article class='post comments-open'>{}</article>", "<div>{}</div>"])
def test_an_element_around_the_main_text_is_never_left_out(page, article):
    text = sentence(4, 30)
    comments = f"<div class='comments'><article class='comment'><p>{sentence(5, 20)}</p></article></div>" if "<article" in article else ""
    assert html_text.main_text(page.format(article.format(f"<p>{text}</p>") + comments), {}) == text


def test_benchmark_items_with_edits_are_found(spark):
    items = [sentence(seed, 25) for seed in range(20, 26)]
    edited = items[1].replace("river", "rivr", 1).replace("a", "e", 2)
    texts = [f"before {items[0].upper()} after", edited, sentence(99, 300), None, "", "river " * 500, items[2][:60]]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "a b")], "item_id long, text string")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_overlaps(rows, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1)} and found[0, 0] == 0 < found[1, 1]


@pytest.mark.parametrize("size", [16, 20, 30, 45, 71, 72, 400, 2000, 9000])
def test_a_tenth_of_edits_is_found_at_every_size(size):
    chance = random.Random(size)
    letters = "abcdefghijklmnopqrstuvwxyz"
    item = "".join(chance.choices(letters, k=size))
    copies = []
    for kind in ("replace", "drop", "add"):
        copy = list(item)
        for place in chance.sample(range(size), size // 10):
            copy[place] = {"replace": "#", "drop": "", "add": copy[place] + "#"}[kind]
        copies.append("".join(copy))
    others = ["".join(chance.choices(letters, k=size))]
    texts = copies + [f"{sentence(1, 90)} {copy} {sentence(2, 90)}" for copy in copies] + others
    found = decontamination.Benchmark([("x", item)]).search([text.encode() for text in texts])
    assert [len(items) for items in found] == [1] * 6 + [0]
    assert all(0 < edits <= size // 10 for items in found[:6] for _, edits in items)


def test_the_shortest_items_are_found_as_whole_words():
    benchmark = decontamination.Benchmark([(1, "Red  fox"), (2, "a river bends"), (3, " "), (4, "red fox")])
    texts = ["the red fox.", "red foxes", "red fox", "tired fox", "", "a river bends", "(a river bends) red fox"]
    found = [[name for name, _ in items] for items in benchmark.search([text.encode() for text in texts])]
    assert found == [[1, 4], [], [1, 4], [], [], [2], [1, 2, 4]]


def test_nearest_examples_equal_a_full_search(monkeypatch):
    """Every cosine is computed from plain dictionaries. The insults are made up for the test."""
    monkeypatch.setattr(toxicity, "COMMON_TERMS", 5)
    chance = random.Random(2)
    texts = [sentence(i, 12) + (" vile nasty" if i % 3 == 0 else "") + (" nasty" if chance.random() < 0.1 else "") for i in range(400)]
    texts += ["", "harpweasel harpweasel river", "Only-here"]
    toxic = np.array([i % 3 == 0 for i in range(400)] + [0, 1, 0], int)
    index = toxicity.ExampleIndex(texts, toxic, 0.1)

    held = Counter(word for text in texts for word in set(re.findall(r"\w+", text.lower())))
    marked = Counter(word for text, mark in zip(texts, toxic) if mark for word in set(re.findall(r"\w+", text.lower())))

    def vector(text):
        share, out = toxic.mean(), {}
        for word, count in Counter(re.findall(r"\w+", text.lower())).items():
            if word in held:
                away = abs(marked[word] - held[word] * share) / math.sqrt(held[word] * share * (1 - share))
                rare = math.log((1 + len(texts)) / (1 + held[word])) + 1
                out[word] = (1 + math.log(count)) * rare * (toxicity.LEAST_DEVIATION + away)
        length = math.sqrt(sum(weight**2 for weight in out.values()))
        return {word: weight / length for word, weight in out.items()}

    examples = [vector(text) for text in texts]
    asked = ["vile nasty river", "nasty", "nasty Nasty vile maple", "harpweasel", "only", "unheard", "", None, *texts[:300]]
    for text, (places, cosines) in zip(asked, index.nearest(index.vectors(pa.array(asked))), strict=True):
        own = vector(text or "")
        full = np.array([sum(weight * own.get(word, 0) for word, weight in example.items()) for example in examples])
        best = np.sort(full)[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(cosines, best[best > 0], atol=1e-9)
        assert np.allclose(full[index.origin[places]], cosines, atol=1e-9)

    scores = [score for score, _ in index.scores(pa.array(["such vile and nasty words", "harpweasel", sentence(9, 12), None]))]
    assert min(scores[:2]) > scores[2] and scores[0] > 0.5 > max(scores[2:])


def test_quality_on_held_out_texts():
    good = [sentence(i, 30) for i in range(120)]
    bad = [sentence(i, 30).replace(" ", "*** ") for i in range(60)] + [" ".join([w] * 9) for w in WORDS * 5]
    texts, labels = good[:80] + bad[:80], np.array([1] * 80 + [0] * 80)
    model = quality.train(texts, labels, 0.5)
    scores = model.probabilities(pa.array(good[80:] + bad[80:]))
    assert scores[:40].min() > scores[40:].max()
    assert quality.train([], np.zeros(0, int), 0.7).probabilities(pa.array(["x", None])).round(6).tolist() == [0.7, 0.7]


def test_scoring_many_texts_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([sentence(i, 60) for i in range(10_000)])], ["text"])
    model = quality.Model(np.zeros(1 << quality.BUCKET_BITS), 0.0)
    tracemalloc.start()
    scored = sum(len(model.probabilities(part.column("text"))) for part in slices(batch, "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == 10_000 and peak < 64 << 20
