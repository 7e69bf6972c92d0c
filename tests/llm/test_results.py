"""Operators against brute force, exact round trips and held-out examples, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnkit.llm import decontamination, html_text, merkle, near_dedup, personal_data, secret_scan, source_mixing
from churnkit.llm.common import pinned, running_totals
from churnkit.llm.components import connected_components
from churnkit.llm.language_id import language_of, learn_languages, with_known_language
from churnkit.llm.toxicity import fit_positive_unlabelled

KEY = "AKIA" + "ABCD1234EFGH5678"  # made up for the test
OPAQUE = "q9Zt7LmX2vB8nK4wR6sY1"


def test_running_totals(spark):
    values = [random.Random(1).randrange(9) for _ in range(300)]
    rows = spark.createDataFrame([(values,), ([5],)], "v array<long>").select(running_totals(F.col("v"))).collect()
    assert rows[0][0] == np.cumsum(values).tolist() and rows[1][0] == [5]


def test_no_character_joins_a_secret(make_docs):
    # Made up: a NUL is no blank.
    rows = secret_scan.find_secrets(make_docs([(1, "password\0=\0abcdefghijklmnop1", "en", "a"), (2, "token = abcdefghijklmnop1", "en", "a")]))
    assert {r.doc_id: [s.rank for s in r.secrets] for r in rows.collect()} == {1: [], 2: [0]}


def test_secrets_by_ownership(make_docs):
    example = "password = 'abcdefghijkl'"
    docs = make_docs([(1, f"é {example} {OPAQUE}", "en", "ann/x"), (2, example, "en", "bob/y"),
                      (3, f"{example} key {KEY}", "en", "cyd/z"), (4, "token: token=abc secret=short", "en", "ann/x")])
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    spans = lambda i: [(secret_scan.KINDS[s["rank"]], s.start, s.end, s.live) for s in found[i]]
    assert spans(1) == [("assign", 2, 26, False), ("opaque", 28, 28 + len(OPAQUE), True)]
    assert spans(3)[1] == ("access", 30, 30 + len(KEY), True)
    assert spans(4) == []
    assert found[1][0].owners == 3


def test_mix_meets_targets(make_docs):
    rng = random.Random(3)
    docs = make_docs([(i, "w " * rng.randrange(1, 40), "en", rng.choice("aaaab") if i % 9 else "c")
                      for i in range(900)] + [(1000, "only one", "en", None)])
    rows = source_mixing.mix_sources(docs).withColumn("taken", F.col("size") * F.col("copies"))
    first = rows.collect()
    assert sorted(map(str, first)) == sorted(map(str, rows.collect()))
    total = sum(r["size"] for r in first)
    by = {}
    for r in first:
        assert 0 <= r.copies <= 3
        by.setdefault((r.source_size, r.target), []).append(r.taken)
    assert abs(sum(t for _, t in by) - total) < 1e-6
    assert all(target <= 3 * size + 1e-6 and abs(sum(taken) - target) <= 40 for (size, target), taken in by.items())


def test_fingerprints_and_groups(spark, make_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(30)]
    texts += [t.replace("w1 ", "w2 ", 1) for t in texts[:15]] + ["", None, "One two"]
    rows = near_dedup.near_duplicates(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    prints = {r.doc_id: r.print & (1 << 64) - 1 for r in rows}
    assert prints[47] == xxhash.xxh64_intdigest(b"one two", 42) and prints[45] == 0
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: r.component for r in rows} == group


def test_crowded_probe_values_lose_no_pair(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(62)
    prints = np.array(sorted({centre ^ sum(1 << b for b in rng.sample(range(62), rng.choice([1, 2, 3])))
                              for _ in range(400)}))
    want = sum(int((np.bitwise_count(p ^ prints[i + 1:]) <= 2).sum()) for i, p in enumerate(prints))
    table = pinned(spark.createDataFrame([(int(p),) for p in prints], "print long"))
    assert near_dedup.near_fingerprints(table, bucket=40).count() == want


@pytest.mark.parametrize("thresholds", [[1, 0, -1], [-1, 1, 0], [2, -1, -1]])
def test_crowded_flipped_values_lose_no_pair(spark, monkeypatch, thresholds):
    monkeypatch.setattr(near_dedup, "allot_thresholds", lambda *_: thresholds)
    rng = random.Random(6)
    # All are a few flips away from one fingerprint, so every group of bits has crowded values.
    prints = list({sum(1 << b for b in rng.sample(range(63), rng.randrange(5))) for _ in range(500)})
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    assert {(r.a, r.b) for r in near_dedup.near_fingerprints(table, bucket=100).collect()} == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def test_fingerprint_trees(spark):
    lines = [" ".join(f"{c}{i}" for i in range(12)) for c in "abcdefgh"]
    one, other = "\n".join(lines), "\n".join([*lines[:3], "changed", *lines[4:]])
    row = spark.createDataFrame([(one, other)], "one string, other string").select(
        merkle.merkle_tree(F.col("one")).alias("a"), merkle.merkle_tree(F.col("other")).alias("b")).select(
        merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("where"),
        merkle.likeness(merkle.tree_runs(F.col("a")), merkle.tree_runs(F.col("b"))).alias("near"),
        (merkle.tree_root(F.col("a")) == merkle.tree_root(F.col("a"))).alias("same"),
        (merkle.tree_root(F.col("a")) == merkle.tree_root(F.col("b"))).alias("equal")).first()
    assert [(p.section, p.paragraph) for p in row["where"]] == [(0, 3)]
    assert 0.8 < row.near < 1 and row.same and not row.equal


def test_a_word_in_front_leaves_a_long_line_alike(spark):
    line = " ".join(f"w{i * i % 997}" for i in range(400))
    near = spark.createDataFrame([(line, "new " + line)], "one string, other string").select(merkle.likeness(
        merkle.tree_runs(merkle.merkle_tree(F.col("one"))), merkle.tree_runs(merkle.merkle_tree(F.col("other"))))).first()[0]
    assert 0.95 < near < 1


def test_reports_on_odd_texts(spark, make_docs, tmp_path):
    # Made-up texts: null, empty, blank lines, accents and emoji, and a benchmark passage under two ids.
    passage = " ".join(f"p{i}" for i in range(12))
    texts = [None, "", "a\n\nb c", "déjà vu 😀 " * 9, f"Before {passage.upper()} after", passage, passage, "x"]
    ids = [5, -3, 8, 2, 11, 7, 30, 4]
    make_docs([(i, t, "en", "a") for i, t in zip(ids, texts, strict=True)]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q2", passage), ("q10", passage), ("q3", "no such text"), (None, None)], "item_id string, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    by_id = {i: t or "" for i, t in zip(ids, texts, strict=True)}
    order = sorted(by_id)
    prints = {r.doc_id: r for r in merkle.fingerprint_report(spark, str(tmp_path)).collect()}
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        quarter = len(by_id[i]) // 4
        edited = by_id[i][:len(by_id[i]) - quarter] + by_id[after][:quarter]
        assert (prints[i].n_chars, prints[i].edited_sha256) == (len(by_id[i]), sha(edited))
        assert (prints[i].fingerprint == prints[i].edited_fingerprint) == (edited == by_id[i])
        assert (prints[i].near_next == 1) == (by_id[i] == by_id[after])
    leaks = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
             for r in decontamination.leak_report(spark, str(tmp_path)).collect()}
    hit = lambda n: (n, 12, 2, sha("q10,q2"), True)
    assert [leaks[i] for i in (11, 7, 30)] == [hit(14), hit(12), hit(12)]
    assert [leaks[i] for i in (5, -3, 8, 4)] == [(n, 0, 0, sha(""), False) for n in (0, 0, 3, 1)]


def test_next_text_wraps_round(make_docs):
    ids = random.Random(2).sample(range(-500, 10_000), 300)
    rows = merkle.with_next_text(make_docs([(i, f"t{i}", "en", "a") for i in ids])).collect()
    ids.sort()
    assert {r.doc_id: r.next_text for r in rows} == {i: f"t{j}" for i, j in zip(ids, ids[1:] + ids[:1], strict=True)}


@pytest.mark.parametrize("at_once", [2, 500_000])
def test_leaks_match_brute_force(spark, make_docs, at_once):
    rng = random.Random(4)
    draw = lambda n: [rng.choice("ab") for _ in range(n)]
    items = [draw(n) for n in (12, 10, 4, 15)] + [[]]
    docs = [draw(n) for n in (0, 3, 40, 90, 200)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: (sorted(r.hit_words), r["items"]) for r in decontamination.leaks(
        make_docs([(i, "-".join(w).upper(), "en", "a") for i, w in enumerate(docs)]), bench, at_once=at_once).collect()}
    for i, words in enumerate(docs):
        hit, names = set(), set()
        for k, item in enumerate(items):
            for s in range(max(1, len(item) - 9) if item else 0):
                gram = item[s:s + 10]
                for at in range(len(words) - len(gram) + 1):
                    if words[at:at + len(gram)] == gram:
                        hit |= set(range(at, at + len(gram)))
                        names.add(str(k))
        assert got.get(i, ([], [])) == (sorted(hit), sorted(names))


def test_cut_leaks_keep_the_rest(spark, make_docs):
    bench = spark.createDataFrame([(1, "the secret answer")], "item_id long, text string")
    docs = make_docs([(1, "(Start) The secret, answer. End!", "en", "a"), (2, "Untouched text.", "en", "a")])
    got = {r.doc_id: r.text for r in decontamination.without_leaks(docs, bench, cut=True).collect()}
    assert got == {1: "(Start. End!", 2: "Untouched text."} or got == {1: "(Start). End!", 2: "Untouched text."}


def test_languages_and_mixed_texts(make_docs):
    rng = random.Random(6)
    stems = {"en": "the thing with which they thought".split(), "es": "la ción que mente ado para".split(),
             "el": "και το της ένα λόγος".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(stems[lang], k=rng.choice([1, 2]))) for _ in range(n))
    docs = make_docs([(i, text(lang, 30), lang, "a") for i in range(90) for lang in [list(stems)[i % 3]]])
    tests = make_docs([(1, text("es", 20), None, None), (2, text("en", 20) + " " + text("el", 60), None, None),
                       (3, "123 ...", None, None)])
    got = tests.select("doc_id", language_of(tests, learn_languages(docs)).alias("f")).collect()
    assert {r.doc_id: r.f.lang for r in got} == {1: "es", 2: "el", 3: "und"}


def test_language_stage_keeps_texts_without_labels(make_docs):
    for lang in (None, "und"):
        docs = make_docs([(1, "the house on the hill", lang, "a"), (2, "123 ...", lang, "a"), (3, None, lang, "a")])
        assert [r.doc_id for r in with_known_language(docs).collect()] == [1]


def test_positive_unlabelled_fit_finds_the_toxic_word():
    rng = np.random.default_rng(1)
    doc = lambda toxic: np.unique(np.append(rng.integers(10, 500, 40), [5] if toxic else [600])).astype(np.int32)
    model = fit_positive_unlabelled([doc(True) for _ in range(200)], [doc(i % 10 == 0) for i in range(2000)],
                                    np.array([5, 600], np.int32), 0.1)
    at = dict(zip(model.words.tolist(), model.weights, strict=True))
    assert at[5] + model.bias > 1 and at[600] + model.bias < -1


def test_personal_data_patterns_and_tagger():
    text = "é ann.b@mail.example.com 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 +1 (017) 555-7713 a@b"  # made up
    found = [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.pattern_spans(text)]
    assert found == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (017) 555-7713")]
    rng = random.Random(1)
    windows, spans = [], []
    for _ in range(400):
        before, number = "ab cd ef gh"[:rng.randrange(12)], f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
        windows.append(f"{before} {number} xy {rng.randrange(99)}")
        spans.append([(3, len(before) + 1, len(before) + 1 + len(number))])
    tagger = personal_data.Tagger()
    tagger.fit(windows[:350], spans[:350], epochs=12)
    hits = sum(a == b for a, b in zip(tagger.spans(windows[350:]), spans[350:], strict=True))
    assert hits >= 45
    far = "ab cd ef g " * 100 + windows[0]
    assert personal_data.checked(far, tagger.spans([far])[0]) == [(3, s + 1100, e + 1100) for _, s, e in spans[0]]


def test_personal_data_sample_has_windows_of_both_kinds(spark):
    # Made-up addresses; the first text is repeated.
    texts = ["write to a@b.example"] * 30 + [f"write to a{i}@b.example" for i in range(30)]
    texts += [f"room {i} is free" for i in range(30)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = personal_data.training_sample(table, 20, 10).collect()
    assert sorted(bool(r.spans) for r in rows) == [False] * 10 + [True] * 20
    assert len({r.window for r in rows}) == 30
    assert personal_data.training_sample(table).count() == 61


def test_markup_inside_an_article():
    page = ("<body class='comments-open'><form><article><header><h1>Head</h1><p>By me</p></header><p>Text</p>"
            "<div class='sidebar'>Side</div><div class='cookie-notice'>Note</div><ul class='list'><li>Item</li></ul>"
            "<div class='comments'><p>Reply</p></div></article><p>After</p></form><p>End</p>")
    assert {b.text: html_text.is_article(b) for b in html_text.blocks_of(page)} == {
        "Head": True, "By me": None, "Text": True, "Side": False, "Note": False, "Item": True, "Reply": False,
        "After": False, "End": None}


def test_article_of_pages_without_marks(spark):
    words = "river house stone light morning quiet road field winter garden".split()
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    page = lambda title, body: (
        f"<div class='menu'><a>Home</a></div><div class='content'><h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in body)
        + f"</div><div class='comments'><p>{text(12)}</p></div><div class='footer'>{text(4)}</div>")
    pages = [page(text(4), [text(30) for _ in range(4)]) for _ in range(150)]
    labeller = html_text.learn_layout(spark.createDataFrame([(p,) for p in pages], "html string"))
    tests = [(text(4), [text(30) for _ in range(3)]) for _ in range(20)]
    found = labeller.articles([html_text.blocks_of(page(*t)) for t in tests])
    assert [[b.text for b in blocks] for blocks in found] == [[title, *body] for title, body in tests]


def test_article_of_an_unknown_layout(spark):
    words = "river house stone light morning quiet road field winter garden".split()
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    pages = [f"<html><head><title>{text(3)}</title></head><body><nav><a>{text(1)}</a></nav><article><h1>{text(4)}</h1>"
             + "".join(f"<p>{text(30)}</p>" for _ in range(4)) + f"</article><footer>{text(5)}</footer></body></html>"
             for _ in range(150)]
    labeller = html_text.learn_layout(spark.createDataFrame([(p,) for p in pages], "html string"))
    page = ("<div class='top menu'><a>Home</a></div><div class='post-content'><h1>A &amp; B</h1><p>First  <b>one</b>."
            "<script>x('</p>')</script><p>Second one.</div><div class='comments'><p>Nice river and stone.</div>")
    assert [b.text for b in labeller.article(html_text.blocks_of(page))] == ["A & B", "First one.", "Second one."]


def test_simhash_matches_its_definition():
    text = "The cat, the DOG and\tthe É bird " * 5
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert near_dedup.simhash(text) & (1 << 64) - 1 == want
