"""Near copies, hard negatives and ranked search against plain Python, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wareflow.llm import lexical, linking, minhash, negatives, similarity


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("task_weight", [linking.TASK_WEIGHT, 1 << 13])
def test_minhash_groups_equal_brute_force(spark, monkeypatch, task_weight):
    # Invented texts: copies of one text with more and more words changed.
    rng = random.Random(3)
    vocabulary = [f"Word{i}" for i in range(500)]
    base, rows = rng.choices(vocabulary, k=150), []
    for edits in range(40):
        words = list(base)
        for place in rng.sample(range(150), edits // 8):
            words[place] = rng.choice(vocabulary)
        rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, " ".join(rng.choices(vocabulary, k=60))) for i in range(20)]
    rows += [(80, rows[0][1].upper()), (80, rows[0][1].upper()), (81, rows[45][1]), (81, rows[46][1]),
             (82, None), (83, ""), (84, " \n"), (85, "two words"), (86, "Two  words"), (87, "word " * 9000)]
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    wanted = Counter((doc, len(s), smallest[g]) for (doc, _), s, g in zip(rows, sets, group, strict=True))
    monkeypatch.setattr(linking, "TASK_WEIGHT", task_weight)
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                  "doc_id long, text string, key string, size int").repartition(3)
    assert Counter(map(tuple, minhash.minhash_duplicates(table).collect())) == wanted
    if task_weight == linking.TASK_WEIGHT:
        assert minhash.minhash_duplicates(table.limit(0)).count() == 0


def test_a_large_group_of_near_copies_is_not_compared_in_pairs(monkeypatch):
    # Invented sets: variants of one set, and one that shares half of it.
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2 ** 63, 200, dtype=np.uint64)
    rows = [np.append(base[k % 8:], rng.integers(0, 2 ** 63, 4, dtype=np.uint64)) for k in range(300)]
    rows.append(np.append(base[:100], rng.integers(0, 2 ** 63, 100, dtype=np.uint64)))
    bounds = np.cumsum([0, *map(len, rows)])
    sets = similarity.Sets(np.concatenate(rows), bounds, np.zeros(len(rows), np.uint64))
    table = pa.table({"group": np.zeros(301, int), "part": np.zeros(301, int), "key": np.arange(301),
                      "asks": np.ones(301, bool), "stays": np.ones(301, bool), "size": sets.sizes(),
                      "bits": list(similarity.parities(sets).view(np.int64)),
                      "grams": [r.view(np.int64) for r in rows]})
    compared, tree = [], similarity.PrefixTree
    monkeypatch.setattr(similarity, "PrefixTree", lambda sets: compared.append(len(sets)) or tree(sets))
    links = linking.connect(table, similarity.on_trees(85))
    assert sorted({*links["a"].to_pylist(), *links["b"].to_pylist()}) == list(range(300))
    assert links.num_rows == 299 and sum(compared) < 600


@pytest.mark.parametrize("task_weight", [linking.TASK_WEIGHT, 1 << 12])
def test_similar_groups_equal_brute_force(spark, monkeypatch, task_weight):
    # Invented texts: two families of near copies that share a passage.
    rng = random.Random(9)
    vocabulary, rows = [f"w{i}" for i in range(900)], []
    shared = rng.choices(vocabulary, k=40)
    for _ in range(2):
        base = rng.choices(vocabulary, k=110) + shared
        for edits in range(36):
            words = list(base)
            for place in rng.sample(range(150), edits // 6):
                words[place] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    sets, group = [shingles(text, 4) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    monkeypatch.setattr(linking, "TASK_WEIGHT", task_weight)
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (doc, len(s), g) for (doc, _), s, g in zip(rows, sets, group, strict=True)]


def test_estimates_are_corrected_for_chance():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2 ** 63, 6000, dtype=np.uint64)
    grams = [np.append(common[:5100], rng.integers(0, 2 ** 63, 450, dtype=np.uint64)) for _ in range(2)]
    sets = minhash.Sets(np.concatenate(grams), np.array([0, 5550, 11100]), np.zeros(2, np.uint64))
    bits = minhash.packed_bits(minhash.minima(sets))
    count = minhash.BANDS * minhash.ROWS
    share = 1 - minhash.unequal(bits[0], bits[1:])[0] / count
    assert abs((share - 0.25) / 0.75 - 0.85) < 0.15
    assert 0.1 * count < minhash.most_unequal(85) < 0.3 * count


def test_the_curve_visits_neighbours():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    line = cells[np.argsort(negatives.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(line, axis=0)).sum(1) == 1).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8)) * 60
    rows = [(i, int(rng.integers(3)), (centres[i % 12] + rng.normal(size=8) * 9).astype(int).tolist())
            for i in range(1500)]
    rows += [(1500 + i, 1, rows[100][2]) for i in range(150)]  # many equal vectors
    odd = [(2000, None, [1] * 8), (2100, 1, None), (2200, 1, [None] * 8), (2300, 1, [5, 6]), (2301, 1, [5, 6]),
           (2302, 2, [5, 5]), (2400, 2, [])]
    ids, labels, vectors = (np.array(x) for x in zip(*rows, strict=True))
    wanted = {(2300, 2301, 1, 2302, 61, 55)}
    for i in np.flatnonzero(ids % 100 == 0):
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        for p in [k for k in order if labels[k] == labels[i] and k != i][:5]:
            near = [k for k in order if labels[k] != labels[i]
                    and 80 * score[p] <= 100 * score[k] <= 100 * score[p]][:5]
            wanted |= {(ids[i], ids[p], r, ids[k], score[p], score[k]) for r, k in enumerate(near, 1)}
    monkeypatch.setattr(negatives, "BLOCK", 100)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCKS", 2)
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:3]],
                                  "vec_id long, label int, vector array<long>, block int").repartition(3)
    found = negatives.hard_negatives(table).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted
    assert negatives.hard_negatives(table.limit(0)).count() == 0


def test_only_blocks_that_can_hold_a_result_are_read():
    vectors = pa.list_(pa.int64())
    window = [{"id": 0, "low": 90, "high": 100}]
    table = pa.table({
        "asks": [True, False, False, False], "team": [1] * 4, "block": [None, 1, 2, 3],
        "vector": pa.array([[10, -1], None, None, None], vectors), "windows": [window, None, None, None],
        "low": pa.array([None, [0, 0], [8, 0], [11, 0]], vectors),
        "high": pa.array([None, [8, 9], [12, 9], [12, 5]], vectors)})
    assert negatives.choose_blocks(table)["block"].to_pylist() == [2]


def test_ranked_search_equals_brute_force(spark, monkeypatch):
    # Invented texts with frequent and rare words.
    rng = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["Été", "x-ray", "ÉTÉ", "a_b"]

    def text(size: int) -> str:
        return " ".join(words[min(int(rng.expovariate(0.1)), 63)] for _ in range(size))

    docs = [(i, text(rng.randint(1, 80))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?!"), (5, docs[5][1]), (303, "w1 " * 20000)]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "nothing like it"), (10, "w63 w62"), (0, "zz")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text: str | None) -> list[str]:
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [Counter(terms(text)) for _, text in docs]
    sizes = [c.total() for c in counts]
    held, number, total = Counter(t for c in counts for t in c), sum(n > 0 for n in sizes), sum(sizes)
    wanted = []
    for item, text in items[:-1]:
        scores = []
        for (doc, _), own, n in zip(docs, counts, sizes, strict=True):
            middle = 50 + 50 * n * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 20 * middle)) for t in set(terms(text)) & set(own))
            scores += [(-score, doc)] if score else []
        wanted += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:50], 1)]
    monkeypatch.setattr(lexical, "SHARD_ENTRIES", 1000)
    monkeypatch.setattr(lexical, "TEAM_ITEMS", 3)
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, row int").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical.ranked_search(table, queries).collect())) == wanted
    assert lexical.ranked_search(table.limit(0), queries).count() == 0
    assert lexical.ranked_search(table, queries.limit(0)).count() == 0
