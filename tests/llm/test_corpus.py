"""Corpus operators against plain Python on small rows made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wareflow.llm import (
    language,
    likelihood,
    mixing,
    neighbours,
    packing,
    perplexity,
    repeats,
    sharding,
    similarity,
)
from wareflow.llm.pages import extract_main_text, main_text
from wareflow.llm.words import split_words

SCHEMA = "doc_id long, text string, lang string, source string, key string, row int"


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: prose, copies, near copies, shared passages, odd rows."""
    rng = random.Random(4)
    english = "the of and house river stone with under light water moving slowly".split()
    german = "der und nicht schön straße über grün fluß langsam mächtig wasser".split()
    texts = []
    for i in range(60):
        words = german if i % 3 == 0 else english
        texts.append((" ".join(rng.choice(words) + rng.choice(["", "s", "er", "lich"])
                               for _ in range(rng.randint(20, 300))), "de" if i % 3 == 0 else "en"))
    passage = texts[4][0][:260]
    texts += [texts[1], texts[1], (texts[2][0] + " end", "en"), (passage + "\n" + texts[5][0], "en"),
              (texts[6][0] + passage, "en"), ("é" * 150, "en"), ("x" * 5000, "en"), ("ab " * 400, "en"),
              (None, "en"), ("", None), (" \n\t", "de"), ("12 !? 7", "en"), ("one", None)]
    return [(i, text, lang, None if i % 7 == 0 else f"s{i % 3}", "clash", i)
            for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_hold_every_source(docs, empty, rows):
    out = sharding.interleaved_shards(docs, shards=4).collect()
    assert sorted(r.doc_id for r in out) == [r[0] for r in rows]
    sizes = Counter(r.shard for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))
    mixture = Counter((r.source, r.shard) for r in out)
    for source in {r[3] for r in rows}:
        held = [mixture[source, shard] for shard in sizes]
        assert max(held) - min(held) <= 2
    named = docs.withColumns({"shard": F.lit("clash"), "slot": F.lit("clash")})
    again = sharding.interleaved_shards(named, shards=4).select(*sharding.interleaved_shards(docs).columns)
    assert sorted(again.collect(), key=lambda r: r.doc_id) == sorted(out, key=lambda r: r.doc_id)
    assert sharding.interleaved_shards(empty).count() == 0


def test_mix_meets_its_targets(docs, empty, rows):
    out = mixing.mix_sources(docs).collect()
    words = {r[0]: len(spaced(r[1])) for r in rows}
    assert {r.doc_id: r.size for r in out} == words
    assert all(0 <= r.taken <= 3 * r["size"] for r in out)
    targets = {r.source: r.target for r in out}
    assert math.isclose(sum(targets.values()), sum(words.values()), rel_tol=1e-9)
    for source, target in targets.items():
        taken = sum(r.taken for r in out if r.source == source)
        assert abs(taken - target) <= 3 * mixing.BLOCK_WORDS
    assert sorted(out) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    out = packing.pack_documents(docs, path, capacity=128).collect()
    total = Counter()
    for r in out:
        total[r.doc_id] += r.length
    assert total == {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
                     for r in docs.collect()}
    bins = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert bins.get(r.sequence_id, 0) == r.offset
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 128
    assert len(bins) <= math.ceil(sum(total.values()) / 128) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_bins_use_every_length():
    counts = np.random.default_rng(1).integers(0, 9, 101)
    counts[0] = 0
    bins = packing.pack_lengths(counts, 100)
    used = Counter()
    for lengths, times in bins:
        assert sum(lengths) <= 100
        used.update({n: c * times for n, c in Counter(lengths).items()})
    assert all(used[n] == c for n, c in enumerate(counts))


def test_near_copies_equal_brute_force(docs, empty, rows):
    sets = {}
    for doc, text, *_ in rows:
        words = spaced(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    out = {r.doc_id: (r["size"], r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert out == {doc: (len(sets[doc]), group[doc]) for doc in sets}
    assert similarity.similar_documents(empty).count() == 0


def test_removed_passages_equal_brute_force(docs, empty, rows):
    seen, wanted = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        wanted[doc] = (bytes(x for x, g in zip(data, gone, strict=True) if not g),
                       len(re.findall(b"\1+", gone)))
    out = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert out == wanted
    for r in repeats.remove_repeats(docs, characters=True).collect():
        bytes(r.kept).decode()
    assert repeats.remove_repeats(empty).count() == 0


def test_a_common_line_is_compared_in_small_parts(spark, monkeypatch):
    # Invented texts around one line; some share more than the line.
    rng = random.Random(7)

    def noise(size: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=size))

    line, before, after = noise(53), noise(90), noise(90)
    texts = [noise(120) + line + noise(120) for _ in range(400)]
    texts += [noise(60) + before[-k:] + line + after[:90 - k] + noise(60) for k in range(1, 90, 4)]
    texts += [noise(80) + before[-20:] + line + after[:27] + noise(80) for _ in range(60)]
    seen, wanted = set(), {}
    for doc, text in enumerate(texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(text[i:i + 100])
        wanted[doc] = "".join(x for x, g in zip(text, gone, strict=True) if not g)
    compare = repeats.compare_bucket

    def compare_few(table):
        assert table.num_rows <= 200
        return compare(table)

    monkeypatch.setattr(repeats, "compare_bucket", compare_few)
    monkeypatch.setattr(repeats, "BUCKET_ROWS", 40)
    monkeypatch.setattr(repeats, "CROWD", 30, raising=False)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: bytes(r.kept).decode() for r in repeats.remove_repeats(table).collect()}
    assert out == wanted


def test_repeated_rows_are_one_document(spark):
    # Invented texts; two rows repeat id and text, two share only the id.
    rng = random.Random(5)
    one, two, three = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(3))
    rows = [(1, one), (1, one), (2, two + one[:150]), (2, two + one[:150]), (3, three), (3, two)]
    for parts in (1, 6):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        out = sorted((r.doc_id, bytes(r.kept).decode()) for r in repeats.remove_repeats(
            table).collect())
        assert out == sorted([(1, one), (1, one), (2, two), (2, two), (3, three), (3, "")])


def test_pipeline_keeps_one_of_repeated_rows(spark):
    # Invented text.
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    docs = spark.createDataFrame([(1, text, 479), (1, text, 479), (2, "short", 5)],
                                 "doc_id long, text string, n_chars long").repartition(3)
    for stage in (corpus_pipeline.without_near_copies, corpus_pipeline.without_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect())) == [(1, text, 479), (2, "short", 5)]


def test_language_of_held_out_texts(docs, empty, rows):
    found = {r.doc_id: r for r in language.identify_language(
        docs, F.col("doc_id") % 4 != 2, rounds=300).collect()}
    clean = [r for r in rows[:60] if r[0] % 4 == 2]
    assert np.mean([found[r[0]].lang_pred == r[2] for r in clean]) > 0.9
    for doc, text, *_ in rows:
        assert (found[doc].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= found[doc].score <= 1
    assert language.identify_language(empty).count() == 0


def test_quality_measures_equal_brute_force(docs, empty, rows):
    out = {r.doc_id: r for r in perplexity.quality_rules(docs).collect()}
    for doc, text, *_ in rows:
        words, lines = spaced(text), [x for x in (text or "").split("\n") if spaced(x)]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1
                 for k in range(5)}
        r = out[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert perplexity.quality_rules(empty).count() == 0


def test_every_use_of_a_repeated_run_counts():
    runs = ["a b c d e", "x1 x2 x3 x4 x5 x6", "a b c d e", "y1 y2 y3 y4 y5", "a b c d e", "z"]
    texts = [" ".join(runs), "a b c d e", " ".join(runs[:2] * 2)]
    words = split_words(pa.array(texts))
    assert perplexity.repeated_words(words, 3).tolist() == [15, 0, 22]


def test_likelihood_counts_and_held_out_gain(spark, empty):
    # Invented texts in which a word mostly decides the next one.
    rng, rows = random.Random(8), [(1000, None), (1001, ""), (1002, "new words only")]
    for doc in range(150):
        at, words = rng.randrange(40), []
        for _ in range(200):
            at = (at * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(40)
            words.append(f"W{at}")
        rows.append((doc, " ".join(words)))
    tokens = {doc: [w.lower() for w in spaced(text)] + ["\n"] for doc, text in rows}
    counts = Counter(w for doc, own in tokens.items() if doc % 5 != 1 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    out = likelihood.score_texts(table, F.col("doc_id") % 5 != 1).collect()
    for r in out:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10(
            (counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own), rel_tol=1e-9)
    held = [r for r in out if r.doc_id % 5 == 1 and r.doc_id < 1000]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert likelihood.score_texts(empty).count() == 0


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16))
    vectors[5] = vectors[20]
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    rows += [(900, None, ""), (920, [0.0] * 16, ""), (940, [float("nan")] * 16, ""),
             (960, [None] * 16, ""), (980, [], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string")
    out = neighbours.nearest_vectors(table).collect()
    assert {r.query_id for r in out} == set(range(0, 900, 20))
    hits = 0
    for query in range(0, 900, 20):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != query][:20]
        own = sorted((r for r in out if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(math.isclose(r.score, score[r.vec_id], abs_tol=1e-9) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 20 * 45
    assert neighbours.nearest_vectors(table.limit(0)).count() == 0


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>T</title></head><body><header><a href=x>Home</a></header>
      <div id="sidebar"><p>Side, text</p></div><article><h1>Title &amp; more</h1>
      <p>First, with a <a href=q>link</a>.<p>Second<br>line.<form>Name</form></article>
      <div class="comments"><p>Great, thanks, really, yes, a lot</p></div>
      <footer>foot</footer></body></html>"""
    assert main_text(page) == "Title & more\n\nFirst, with a link.\n\nSecond line."
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut <")],
                                  "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert texts[2] == texts[3] == "" and texts[4].startswith("cut")
    assert extract_main_text(table.limit(0)).count() == 0


def test_main_text_keeps_articles_in_marked_elements():
    # Invented pages.
    article = "<article><p>One, two.</p><ul><li><a href=x>A source</a></li></ul></article>"
    side = "<div class=sidebar><p>Side</p></div>"
    whole = "One, two.\n\nA source"
    for around in ("<div class='layout has-sidebar'>{}</div>", "<form id=page>{}</form>",
                   "<div class=social-page><div id=search-top>{}</div></div>"):
        assert main_text(f"<body>{around.format(article + side)}</body>") == whole
    text = "<p>" + "Long, plain text. " * 9 + "</p>"
    assert main_text(f"<body><div class='post no-share'>{text}</div>{side}</body>") == (
        "Long, plain text. " * 9).strip()
    comments = f"<div id=comments><article class=comment>{text}</article></div>"
    long_article = "<article><p>" + "Short, but whole. " * 4 + "</p>{}</article>{}"
    for page in (long_article.format(comments, ""), long_article.format("", comments)):
        assert main_text(f"<body>{page}</body>") == ("Short, but whole. " * 4).strip()


def test_main_text_keeps_headings_and_article_boxes():
    # Invented pages.
    text = "<p>" + "Long, plain text. " * 9 + "</p>"
    plain = ("Long, plain text. " * 9).strip()
    assert main_text(f"<body><div><h1>Title</h1></div><div>{text}</div></body>") == f"Title\n\n{plain}"
    for name in ("share-count-table", "search-results", "social shareOfMarket"):
        kept = main_text(f"<article>{text}<div class='{name}'><p>42</p></div></article>")
        assert (kept == f"{plain}\n\n42") == (name != "social shareOfMarket"), name
    for name in ("ad", "social-share-buttons", "related-articles", "comment-list"):
        assert main_text(f"<article>{text}<div class='{name}'><p>No</p></div></article>") == plain, name


def test_every_part_of_long_words_and_rare_languages_are_learned(spark):
    # Invented scripts: words without spaces that differ only behind their start.
    rng = random.Random(12)
    start = "x" * language.STEPS
    rows = [(i, start + "".join(rng.choices("abc" if i % 2 else "def", k=200)), "odd" if i % 2 else "even")
            for i in range(400)] + [(1000 + i, "zz yy xx " * 5, "rare") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(docs, sample_docs=100, rounds=200).join(docs, "doc_id")
    assert found.where("lang_pred != lang").count() <= 4


def test_rows_that_share_an_id_stay_apart(spark):
    # Invented texts; id 1 stands for two of them, and one row repeats.
    rng = random.Random(13)
    one, two, three = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(3))
    rows = [(1, one), (1, two), (2, two + " end"), (3, three), (3, three)]
    groups = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in groups) == [(1, 1), (1, 1), (2, 1), (3, 3), (3, 3)]
    docs = spark.createDataFrame([(*r, len(r[1]), "en", "web") for r in rows],
                                 "doc_id long, text string, n_chars long, lang string, source string")
    mixed = corpus_pipeline.weighted_sources(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in mixed.collect()) == sorted(rows)
    known = corpus_pipeline.known_language(spark, docs.unionByName(docs.limit(1).selectExpr(
        "1L doc_id", "'12 34' text", "5L n_chars", "'en' lang", "'web' source")), "")
    assert sorted((r.doc_id, r.text) for r in known.collect()) == sorted(rows)
