"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter
from zlib import crc32

from churnkit.llm.spelling_variants import spelling_variants, word_counts


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(counts, ratio=5):
    form, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = len(near)
    def last(word):
        return last(form[word]) if form[word] else word
    return {(w, form[w], last(w), n, rows[w], counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    # Made-up words: chains of forms, equal counts, doubled letters, accents, words without neighbours.
    words = {"letter": 900, "leter": 90, "lettter": 100, "lettre": 700, "lette": 10, "better": 900, "bettér": 5, "bétter": 5,
             "aaaaaa": 50, "aaaaaaa": 300, "aaaaa": 2, "zzzzzz": 7, "xletter": 180, "letterx": 181, "lxtter": 5}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == variants(words)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_counts_equal_brute_force(make_docs, odd_rows):
    rows = odd_rows + [(i, f"Straße ÉTÉ naïve{i % 7} über_haupt Wordsworth×{'ab' * (i % 5)}", "de", "a") for i in range(400)]
    want = Counter()
    for key, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = crc32(f"{'' if key is None else key}:{word}".encode())
            if check % 5 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            want[word] += 1
    got = word_counts(make_docs(rows), typo_rate=5, min_length=3, min_count=2)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in want.items() if len(w) >= 3 and n >= 2}
