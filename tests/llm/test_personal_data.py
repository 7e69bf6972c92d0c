"""The personal data tagger on spellings it has not seen, and on texts with very many spans."""

import time
import tracemalloc

import pytest

from churnkit.llm import personal_data
from churnkit.llm.common import table

# Made-up addresses and numbers in loose spellings: kind, text.
HELD_OUT = [
    (3, "(415) 555-0137"), (3, "415.555.0137"), (3, "06-12-34-56-78"), (3, "0171 / 4455 667"), (3, "020 7946 0958"),
    (0, "jane.doe @ mail.example"), (0, "bob@ firm.org"), (0, "info @firm . net"), (0, "a.smith77 @ corp . com"),
    (1, "10 . 0 . 12 . 7"), (1, "192,168,1,20"), (2, "4111/1111/1111/1111"), (2, "5500.0000.0000.0004"),
    (2, "4012 - 8888 - 8888 - 1881")]
AROUND = [("the quiet river ran past ", " and the house stood"), ("Kontakt: ", ", danke."), ("write to ", " today"), ("", ""),
          ("in 2021 we had 40 people; ", " is new")]
PLAIN = ["on 2024-05-17 at 10:45 it rained", "it cost 1,250.00 EUR in 1998-1999", "see v2.10.4 and page 312", "about 45% of 12000 rows @home"]


@pytest.fixture(scope="module")
def tagger(spark, sf_root):
    return personal_data.learn_personal_data(table(spark, sf_root, "documents"))


def test_finds_loose_spellings(tagger):
    texts = [(a + span + b, (kind, len(a), len(a) + len(span))) for kind, span in HELD_OUT for a, b in AROUND]
    found = tagger.spans([t for t, _ in texts])
    hits = sum(want in personal_data.checked(text, own) for (text, want), own in zip(texts, found, strict=True))
    assert hits >= 0.9 * len(texts)
    assert sum(len(personal_data.checked(t, own)) for t, own in zip(PLAIN, tagger.spans(PLAIN), strict=True)) <= 1


def test_very_many_spans_take_memory_in_proportion():
    spans = [(1.0 + i % 3, 3, 10 * i, 10 * i + 8 + 4 * (i % 2)) for i in range(100_000)]
    tracemalloc.start()
    began = time.perf_counter()
    chosen = personal_data._apart(spans)
    assert len(chosen) >= 50_000 and all(a[2] <= b[1] for a, b in zip(chosen, chosen[1:]))
    taken = [(3, 10 * i + 9, 10 * i + 10) for i in range(0, 100_000, 2)]
    assert len(personal_data._clear_of([(3, 10 * i, 10 * i + 9) for i in range(100_000)], taken)) == 100_000
    assert personal_data._clear_of([(3, 0, 10), (3, 10, 19)], taken) == [(3, 10, 19)]
    assert tracemalloc.get_traced_memory()[1] < 150e6 and time.perf_counter() - began < 20
    tracemalloc.stop()
