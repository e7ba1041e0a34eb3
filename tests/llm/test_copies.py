"""Exact copies, near copies, shared lines and source mixes against brute-force versions."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from flatlens.llm import exact_dedup, line_dedup, mixing, simhash

SCHEMA = "doc_id long, text string, source string, size string"
LINES = ["A line that many documents share", "  a LINE that many documents share\t", "short", "", "ein längerer Satz über Äpfel", "x" * 19, "x" * 20]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, near copies, empty and NULL values, and one long text."""
    pick = random.Random(4)
    words = ["alpha", "Beta", "gamma", "delta,", "été", "zu", "el", " x"]
    base = [" ".join(pick.choice(words) for _ in range(200)) for _ in range(6)]
    texts = [None, "", " \t\n", "one", *base, *base, "  ".join(base[0].split(" ")), "long " * 50_000]
    for text in base * 6:
        own = text.split(" ")
        own[pick.randrange(200)] = "changed"
        texts.append(" ".join(own))
    texts += ["\n".join(pick.choice(LINES) for _ in range(pick.randint(1, 6))) for _ in range(40)]
    return [(i * 3, text, pick.choice(["a", "b", "c", None]), "clash") for i, text in enumerate(texts)]


def test_exact_copies(spark, rows):
    groups = defaultdict(list)
    key = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for i, text, *_ in rows:
        groups[key(text)].append(i)
    expected = sorted((i, min(g), len(g), i == min(g), sha256(key(t).encode()).hexdigest())
                      for i, t, *_ in rows for g in [groups[key(t)]])
    got = exact_dedup.exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_near_copies_are_all_linked(spark, rows):
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t, *_ in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, root[a] = changed or low < root[a], min(low, root[a])
    got = simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == root
    assert len(set(root.values())) < len(root)


def test_links_in_large_buckets_connect_like_all_pairs():
    random_bits = np.random.default_rng(2)
    center = random_bits.integers(0, 2**63, 3, dtype=np.uint64)
    flips = np.uint64(1) << random_bits.integers(0, 64, (120, 4), dtype=np.uint64)
    own = np.unique(np.concatenate([c ^ np.bitwise_xor.reduce(flips, axis=1) for c in center]))
    references, _ = simhash.pivots(6)
    left, right = simhash.link_buckets(np.zeros(len(own), np.int64), own, references, 4)

    def parts(pairs):
        root = {int(x): int(x) for x in own}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in pairs:
            root[find(int(a))] = find(int(b))
        return {frozenset(y for y in root if find(y) == r) for r in {find(x) for x in root}}

    pairs = [(a, b) for a in own for b in own if int(a ^ b).bit_count() <= 4]
    assert parts(zip(left, right)) == parts(pairs) and len(left) < len(own)


def test_shared_lines_stay_in_the_last_document(spark, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    lost = {k: max(own) for k, own in holders.items() if len(k) >= 20 and len(own) >= 3}
    expected = {i: [x for x in (t or "").split("\n") if lost.get(key(x), i) == i] for i, t, *_ in rows}
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {i: "\n".join(lines) for i, lines in expected.items()}
    assert all(r.n_lines - r.n_dropped == len(expected[r.doc_id]) and r["size"] == "clash" for r in got)


def test_repeated_rows_share_no_line_with_themselves(spark):
    line = "A line that many documents share"
    rows = [(5, line), (5, line), (7, line)]
    got = lambda rows: sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got(rows) == rows
    assert got([*rows, (None, line)]) == [(0, line), (5, ""), (5, ""), (7, line)]


def test_mix_meets_its_targets(spark):
    pick = random.Random(1)
    sizes = {"a": 900, "b": 30, "c": 400, None: 300}
    rows = [(i, "w " * pick.randint(0, 12), source) for source, n in sizes.items() for i in range(n)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), cycle=(1, 2, 3)).collect()
    own, taken, target = Counter(), Counter(), {}
    for r in got:
        own[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    total = sum(own.values())
    assert target["b"] == 3 * own["b"] and sum(target.values()) == pytest.approx(total)
    rest = total - target["b"]  # a, c and NULL weigh 1, 3 and 1
    assert [target[s] / rest for s in ("a", "c", None)] == pytest.approx([0.2, 0.6, 0.2])
    assert all(abs(taken[s] - target[s]) <= 12 for s in own)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact_dedup.exact_copies(none), simhash.near_copies(none), line_dedup.drop_shared_lines(none), mixing.mix_sources(none)):
        assert result.count() == 0
