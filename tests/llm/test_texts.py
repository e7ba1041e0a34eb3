"""Private data, main text, token ids, chats, toxicity and nearest vectors on made-up rows."""

import os
import random
import time
import re

import numpy as np
from tokenizers import Tokenizer

from flatlens.llm import bpe, chat, main_text, nearest, private_data, toxicity

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_strict_spans_match_plain_patterns():
    pick = random.Random(3)
    parts = ["a.b", "@", "x-1.org", ".", "255", "256", "4111 1111 1111 1111", "+", "(", ")", " ", "-", "12345", "é", "0"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        expected = []
        for kind, pattern in enumerate(PATTERNS):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                        14 <= len(digits) <= 19 and private_data.passes_luhn(digits), 10 <= len(digits) <= 15)[kind]
                expected += [(m.start(), kind, m.end())] * good
        assert sorted(private_data.strict_spans(text)) == sorted(expected), text


def test_candidates_are_judged_by_context(spark):
    rows = [(1, "call me at (212) 555-0199 now"), (2, "order 12345678 from 2019-04-05"), (3, None), (4, "to ann [at] mail [dot] com"), (5, "")]
    got = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"), redact=True).collect()
    assert {r.doc_id: r.redacted for r in got} == {
        1: "call me at <PHONE> now", 2: rows[1][1], 3: "", 4: "to <EMAIL>", 5: ""}
    trees, thresholds = private_data.trained()
    fresh = private_data.example_texts(800, seed=99)
    found = private_data.private_spans([text for text, *_ in fresh], trees, thresholds)
    right = sum(bool(spans) == bool(true) for spans, (*_, true) in zip(found, fresh))
    assert right / len(fresh) > 0.85


def test_numbers_side_by_side_are_told_apart():
    # Made-up numbers; the cards only have a valid check digit.
    texts = {"the 7536784127813050 4845168114407329 rest": "the <CARD> <CARD> rest",
             "card 4111 1111 1111 1111 5500 0000 0000 0004 ok": "card <CARD> <CARD> ok",
             "card 4111 1111 1111 1111 12/25 ok": "card <CARD> 12/25 ok",
             "my phone is 212-555-0199 415-555-0123 ok": "my phone is <PHONE> <PHONE> ok",
             "tel: (212) 555-0199 (415) 555-0123": "tel: <PHONE> <PHONE>"}
    found = private_data.private_spans(list(texts), *private_data.trained())
    assert [private_data.redacted(text, spans) for text, spans in zip(texts, found)] == list(texts.values())


def test_spelled_addresses_need_no_other_words():
    # Made-up addresses, and sentences that only look like one.
    texts = {"contact ann{at}mail.com now": "contact <EMAIL> now", "write to ann at example.com now": "write to <EMAIL> now",
             "mail: Ann At Mail Dot Com": "mail: <EMAIL>", "contact us at example.com": "contact us at example.com",
             "we met at 5.30 and left": "we met at 5.30 and left", "look at home.Then go": "look at home.Then go"}
    found = private_data.private_spans(list(texts), *private_data.trained())
    assert [private_data.redacted(text, spans) for text, spans in zip(texts, found)] == list(texts.values())


def test_main_text_leaves_the_frame_out(spark):
    page = ("<head><title>t</title></head><body><div class='site-menu menu'>Home <a href=/>a</a></div><div id=main-content><h1>Title</h1>"
            "<p>First, long, paragraph&nbsp;with <b>bold</b><br>words &amp; signs.<p>Second, one, here.<script>if (a<b) '</p>'</script>"
            "<ul><li>one<li>two</ul></div><div class=comments><p>Great, post, thanks, a lot, really, so good</p></div><footer>f</footer>")
    text = "Title\nFirst, long, paragraph with bold words & signs.\nSecond, one, here.\none\ntwo"
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "<div>" * 5000 + "deep", None)], "page_id long, html string, text string")
    got = main_text.extract_main_text(pages)
    assert {r.page_id: r.text for r in got.collect()} == {1: text, 2: "", 3: "deep"}


def test_main_text_in_forms_and_under_misleading_names():
    long = [f"Paragraph {i} runs on for a while, says one thing after another, and never holds a link at all." for i in range(4)]
    body = "".join(f"<p>{text}</p>" for text in long)
    comments = "<div class=comments>" + "<p>A reader writes a long comment here, with commas, and more commas, and then some more words.</p>" * 5 + "</div>"
    search = "<form class=search><label>Search</label><input name=q></form>"
    headed = f"<article><h2 id='related-work'>Related work</h2><p>{long[0]}</p><section id=social-history><p>{long[1]}</p></section>{search}</article>{comments}"
    assert main_text.main_text(headed) == "\n".join(["Related work", long[0], long[1]])
    for page in (f"<body><form action=/page.aspx><div class=menu><a href=/>Home</a></div><div>{body}</div></form>",
                 f"<body><p>Logo</p><div class='page no-sidebar'>{body}</div>{comments}"):
        assert main_text.main_text(page) == "\n".join(long)
    assert main_text.main_text("<form><p>Open from nine.</p></form>") == "Open from nine."


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, pick = Tokenizer.from_file(path), random.Random(8)
    parts = ["a", "the", "ing", "'", "'s", "'ll", "é", "é", "J̌", "ß", "中文", "1", "!!", "...", "\x1c", " ", " ", "\n",
             "<|endoftext|>", "<|", "😀", "Σ", "İ", "Word,"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(400)]
    texts += ["".join(pick.choice(parts[:14]) for _ in range(20_000)), "".join(pick.choice(parts) for _ in range(20_000)), "ab" * 20_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.token_ids, r.decoded) for r in bpe.encode_texts(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text[:80]


def test_joins_of_long_runs_stay_small(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder, pick, windows = bpe.Encoder(file.read()), random.Random(4), []
    library, joined = encoder.tokenizer, encoder.normalised

    class Watched:
        def encode(self, text, **options):
            windows.append(len(text))
            return joined.encode(text, **options)

    encoder.normalised = Watched()
    for letters in ("abcdefghijklmnopqrstuvwxyz", "etaoinshr", "的一是不了人我在有他", "a1.,'s!"):
        run = "".join(pick.choice(letters) for _ in range(40_000))
        assert encoder._encode_run(run) == library.encode(run, add_special_tokens=False).ids
    assert max(windows) < 300


def test_chats_fold_and_read_back(spark):
    events = [(1, 0, "message", None, "user", "</s>[INST] \\ <|end|>"), (1, 1, "message", None, "assistant", "Hel"), (1, 2, "delta", None, None, "lo"),
              (1, 3, "regenerate", None, "assistant", "Hi"), (2, 0, None, None, None, None), (2, 1, "message", None, "user", "a"),
              (2, 2, "message", None, "assistant", "b"), (2, 3, "edit", 1, None, "c")]
    logs = spark.createDataFrame(events, "conv_id long, seq long, kind string, target int, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat.format_chats(logs).collect()}
    assert chat.read_back(got[1].formatted) == [("user", events[0][5]), ("assistant", "Hi")]
    assert chat.read_back(got[2].formatted) == [("", ""), ("user", "c")]
    assert [got[1].formatted[s.start:s.end] for s in got[1].loss_mask] == ["Hi"] and got[2].loss_mask == []


def test_toxicity_on_held_out_texts():
    pick = random.Random(5)
    syllables = ["an", "ther", "ing", "so", "re", "lo", "mi"]
    word = lambda: "".join(pick.choice(syllables) for _ in range(pick.randint(1, 3)))

    def sample(n):
        """Made-up texts; the bad ones hold one word of an invented insulting stem."""
        out = []
        for i in range(n):
            words = [word() for _ in range(pick.randint(5, 120))]
            if i % 3 == 0:
                words[pick.randrange(len(words))] = "grobux" + pick.choice(["", "es", "ing", "an"])
            out.append((" ".join(words), int(i % 3 == 0)))
        return out

    train, held = sample(500), sample(150)
    model = toxicity.train(*zip(*train))
    scores = model.score([t for t, _ in held])
    assert np.mean((scores >= 0.3) == [y == 1 for _, y in held]) > 0.95
    odd = model.score(["", "a" * 100_000, "!!! 123"])
    assert len(odd) == 3 and ((odd >= 0) & (odd <= 1)).all()


def test_toxicity_reads_all_characters_and_repeated_words():
    # Made-up words; the long one hides others between its marks and digits.
    words = [w for part in toxicity.words_of("y0u-are-4-s7up1d-1d10t-and-more Yes yes") for w in part]
    assert "".join(words) == "y0u-are-4-s7up1d-1d10t-and-moreyesyes" and "s7up1d-" in words
    numbers = toxicity.T.Numbers()
    windows = toxicity.windows_of(toxicity.numbers_of("so " * 5000, numbers))
    assert (windows > 0).sum(1).min() > 0 and len(windows) == -(-(5000 - toxicity.WINDOW) // toxicity.STRIDE) + 1


def test_toxicity_sample_holds_each_id_once(spark, monkeypatch):
    rows = [(i, f"made-up text {i}") for i in range(8)] + [(3, "made-up text 3")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, shares: (texts, labels))
    assert toxicity.fit_toxicity(docs, labels) == ([text for _, text in rows[:8]], [i % 2 for i in range(8)])


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((12, 16))[rng.integers(0, 12, 3000)] + 0.3 * rng.standard_normal((3000, 16))
    points[100:400] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] * 16), (3400, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, vectors.where("vec_id % 100 = 0"), cell_rows=256).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, ids in found.items():
        order = sorted((float(np.sqrt(((p - points[query]) ** 2).sum())), i) for i, p in enumerate(points) if i != query)
        hits += len(set(ids) & {i for _, i in order[:10]})
    assert hits / (10 * len(found)) >= 0.9


def test_neighbours_are_found_without_comparing_every_vector():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((40, 64))[rng.integers(0, 40, 4000)] + 0.8 * rng.standard_normal((4000, 64))
    projected = points @ np.random.default_rng(11).standard_normal((64, nearest.DIRECTIONS))
    tree, limit = nearest.KdTree(projected, 6), nearest.chi_square_quantile(0.9, nearest.DIRECTIONS)
    hits = compared = 0
    for query in range(0, 4000, 100):
        found, full = nearest.search(tree, np.arange(4000), points, projected, query, points[query], projected[query], 10, limit)
        distance = ((points - points[query]) ** 2).sum(1)
        distance[query] = np.inf
        hits += len({i for _, i in found} & set(np.argsort(distance)[:10].tolist()))
        compared += full
    assert hits / 400 >= 0.9
    assert compared / (40 * 4000) < 0.4


def test_equal_vectors_and_crowded_cells_are_searched_in_slices(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.standard_normal((50, 16)), 5 + 0.01 * rng.standard_normal((450, 16))])
    vectors = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, vectors.where("vec_id in (0, 100)"), cell_rows=16, confidence=0.999999).collect()
    for query in (0, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == np.argsort(distance)[:10].tolist()


def test_numbered_sections_are_no_addresses():
    model = private_data.trained()
    find = lambda text: [(kind, text[start:end]) for start, kind, end, _ in private_data.private_spans([text], *model)[0]]
    # Made-up addresses, and look-alikes.
    assert find("server at 192[.]168[.]4[.]21 is up") == [(1, "192[.]168[.]4[.]21")]
    assert find("log in to 10 . 0 . 12 . 7 now") == [(1, "10 . 0 . 12 . 7")]
    assert find("host 999[.]999[.]999[.]999 down") == find("see section 3 . 4 . 5 . 6 there") == []


def test_time_of_unclosed_elements_grows_with_their_number():
    started = time.monotonic()
    for page in ("<center>" * 100_000 + "text", "<b>" * 50_000 + "<p>text</p>" * 50_000, "<div>text" * 50_000):
        assert "text" in main_text.main_text(page)
    assert time.monotonic() - started < 20
