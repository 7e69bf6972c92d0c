"""Collocations against counts of all phrases."""

import re
from collections import Counter, defaultdict

import pytest

from churnkit.llm.collocations import collocations


def strongest(rows, min_count, top):
    counts, size = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {q[i:i + n] for q, b in kept.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if b >= f[q[i:i + n]]}
        scored = []
        for p in kept.keys() - inner:
            score, k = min((1000 * f[p] * size[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, size[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("group_size", [4_000_000, 50])
def test_collocations_equal_brute_force(make_docs, odd_rows, group_size):
    # Made-up sentences: a pair in all texts, a phrase that only occurs inside a longer one, equal scores.
    rows = odd_rows + [(i, f"New York, one of the best{i % 4}\n{'so ' * (i % 6)}one of them? ÉCOLE d{i} new\tyork", "en", "a") for i in range(60)]
    rows += [(i, "ein mal eins ist eins; ein mal", None if i % 3 else "de", "b") for i in range(40)]
    got = collocations(make_docs(rows).repartition(3), min_count=10, top=25, group_size=group_size)
    assert sorted(tuple(r) for r in got.collect()) == strongest(rows, 10, 25)


def test_no_documents(make_docs):
    assert collocations(make_docs([(1, "a b", "en", "a")]).where("false")).isEmpty()
    assert collocations(make_docs([(1, None, None, None)])).isEmpty()
