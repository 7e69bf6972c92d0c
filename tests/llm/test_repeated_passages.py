"""Repeated passages against a search that compares every window of every document."""

import pytest

from churnkit.llm.repeated_passages import repeat_report, repeated_passages, without_repeats


def remaining(rows, window):
    """Kept text and removed words of each (id, text) row, by comparing all windows."""
    order = [(i if i is not None else float("inf"), (t or "").encode("utf-8", "replace").split()) for i, t, *_ in rows]
    first = {}
    for i, words in order:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for (i, words), row in zip(order, rows, strict=True):
        hit = [False] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < i:
                hit[at:at + window] = [True] * window
        kept = None if row[1] is None else b" ".join(w for w, h in zip(words, hit, strict=True) if not h).decode()
        out.append((row[0], kept, len(words), sum(hit)))
    return sorted(out, key=repr)


def found(docs, **options):
    rows = without_repeats(docs, **options).select("doc_id", "text", "n_words", "passages").collect()
    return sorted(((r.doc_id, r.text, r.n_words, sum(p.end - p.start for p in r.passages)) for r in rows), key=repr)


@pytest.mark.parametrize("group_size", [5_000_000, 40])
def test_repeats_equal_brute_force(make_docs, odd_rows, group_size):
    # Made-up passages: one in very many documents, one that overlaps another, one repeated within a document.
    line = " ".join(f"w{i}" for i in range(20))
    rows = odd_rows + [(100 + i, f"start{i} {line} end{i % 3}", "en", "a") for i in range(300)]
    rows += [(50, f"{line} {line}", "en", "a"), (51, " ".join(f"w{i}" for i in range(5, 40)), "en", "b"),
             (52, " ".join(f"w{i}" for i in range(15, 60)), "de", "b"), (53, "w1 " * 40, "de", "b"), (54, "w1 " * 12, "de", "b")]
    assert found(make_docs(rows).repartition(4), group_size=group_size) == remaining(rows, 13)


def test_passages_are_maximal(make_docs):
    line = " ".join(f"w{i}" for i in range(30))
    docs = make_docs([(1, line, "en", "a"), (2, f"x y {line} z", "en", "a"), (3, "w1 w2 w3", "en", "a")])
    assert [[(p.start, p.end) for p in r.passages] for r in without_repeats(docs).orderBy("doc_id").collect()] == [[], [(2, 32)], []]


def test_no_documents(make_docs):
    assert repeated_passages(make_docs([(1, "a", "en", "a")]).where("false")).isEmpty()
    assert without_repeats(make_docs([(1, None, None, None)]).where("false")).isEmpty()


def test_report(spark, make_docs, tmp_path):
    line = " ".join(f"w{i}" for i in range(13))
    make_docs([(1, line, "en", "a"), (2, f"é {line}", "en", "a"), (3, None, "en", "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeat_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed) for r in rows] == [(13, 0), (14, 13), (0, 0)]
    # SHA-256 of the empty text.
    assert rows[2].kept_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
