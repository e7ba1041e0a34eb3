"""Whitening, lexical search and the quality model against plain versions, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np

from flatlens.llm import lexical_search, quality, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    points[50:150] = points[50]  # copies weigh nothing
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(7, [float(x) for x in points[7]])]
    odd = [(900, None), (901, [float("inf")] * 6), (902, [None] * 6), (903, [1.0]), (904, [])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, n string")
    got = whitening.whiten(vectors, count=3).toPandas()
    grid = np.floor(points * 256)
    distinct = np.unique(grid, axis=0)
    n = len(distinct)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (grid - distinct.mean(0)) @ axes[:, ::-1][:, :3] / values[::-1][:3] ** 0.5
    assert len(got) == 3 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    sums = [int(s) for s in distinct.sum(0)]
    for row in got.itertuples():
        assert math.isclose(abs(row.whitened), abs(expected[row.vec_id, row.component - 1]), rel_tol=1e-9, abs_tol=1e-9)
        assert int(row.deviation) == sum((n * int(x) - s) ** 2 for x, s in zip(grid[row.vec_id], sums))
        assert math.isclose(row.explained, values[::-1][row.component - 1] / values.sum(), rel_tol=1e-9)


def test_whitening_without_spread_and_without_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    rows = whitening.whiten(vectors).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in rows] == [(1, 0, None, None, None)] * 4
    assert whitening.whiten(vectors.limit(0)).collect() == []


def test_pair_totals_of_large_numbers_are_exact():
    rows = np.array([[3_000_000_000, -2_999_999_999], [2_999_999_998, 5]], np.int64)
    single, pair = whitening.pair_totals(rows)
    assert [int(s) for s in single] == [3_000_000_000 ** 2 + 2_999_999_998 ** 2, 2_999_999_999 ** 2 + 25]
    assert [int(p) for p in pair] == [1 + 3_000_000_003 ** 2]


def plain_ranking(docs, items, count):
    """Every document scored for every item, one by one."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    held = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    held = [(i, own, sum(own.values())) for i, own in held if own]
    total, length = len(held), sum(n for *_, n in held)
    docs_with = Counter(t for _, own, _ in held for t in own)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    for item, own_terms in asked.items():
        scores = []
        for i, own, n in held:
            m = 100 - 50 + 50 * n * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * docs_with[t] + 1)))
                                * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m)) for t in own_terms & own.keys()), i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:count], 1)]
    return sorted(out, key=repr)


def test_ranking_equals_scoring_one_by_one(spark, monkeypatch):
    pick = random.Random(2)
    words = ["Tree", "tree", "éa", "ÉA", "x1", "1", "中文", "a_b", "don't", "\x7f", "ß", "--", "river", "stone"]
    text = lambda most: " ".join(pick.choice(words) for _ in range(pick.randint(0, most)))
    docs = [(i, text(12)) for i in range(300)] + [(None, "tree"), (301, None), (302, ""), (5, "tree"), (303, "river " * 3000)]
    docs += [(400 + i, "stone stone") for i in range(60)]  # more equal scores than places
    items = [(i, text(6)) for i in range(20)] + [(3, "river"), (50, None), (51, "unheard"), (52, "stone")]
    for width in (lexical_search.TILE_TERMS, 3):
        monkeypatch.setattr(lexical_search, "TILE_TERMS", width)
        got = lexical_search.rank_documents(
            spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5),
            spark.createDataFrame(items, "item_id long, text string"), count=10)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, items, 10)


def test_ranking_in_blocks_and_of_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i % 7} other{i % 3}") for i in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"word{i} other1") for i in range(9)], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.rank_documents(docs, items, count=4).collect()))
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 40)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items, count=4).collect())) == whole
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []


def made_up_texts(pick, n):
    """Half sentences of made-up words, half lists and stutters of such words."""
    word = lambda: "".join(pick.choice(["an", "ther", "ing", "so", "re", "lo", "mi"]) for _ in range(pick.randint(1, 4)))
    out = []
    for i in range(n):
        words = [word() for _ in range(pick.randint(8, 200))]
        bad = [" | ".join(words), " ".join(w for w in words for _ in range(5))][i % 4 // 2]
        out.append((bad, 0) if i % 2 else (" ".join(words) + ".", 1))
    return out


def test_quality_on_held_out_texts(spark):
    pick = random.Random(9)
    train, held = made_up_texts(pick, 400), made_up_texts(pick, 200)
    docs = spark.createDataFrame([(i, text, 0.5) for i, (text, _) in enumerate(train + held)] + [(None, None, 0.5), (999, "", 0.5)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(train)] + [(None, 1), (999, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    assert scored.columns == docs.columns
    got = {r.doc_id: r.score for r in scored.collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values()) and got[None] == got[999]
    assert np.mean([(got[len(train) + i] >= 0.7) == (y == 1) for i, (_, y) in enumerate(held)]) > 0.95


def test_quality_reads_long_texts_in_pieces(monkeypatch):
    pick = random.Random(3)
    model = quality.train(*zip(*made_up_texts(pick, 60)), epochs=2)
    texts = [text for text, _ in made_up_texts(pick, 20)]
    scorer = quality.Scorer(model.folded(), model.bias)
    whole = scorer.score(texts)
    # The plain average of a text's vectors under the layer.
    for text, score in zip(texts, whole):
        buckets, share = quality.document_features(text)
        logits = share @ model.vectors[buckets] @ model.layer + model.bias
        assert math.isclose(score, 1 / (1 + math.exp(logits[0] - logits[1])), rel_tol=1e-3)
    monkeypatch.setattr(quality, "WORDS_AT_ONCE", 1)
    assert np.allclose(scorer.score(texts), whole)
