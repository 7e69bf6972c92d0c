"""Every operator gives one defined result per row, whatever the rows hold."""

import pytest
from pyspark.sql import functions as F

from churnkit.llm import (
    decontamination, html_text, language_id, merkle, near_dedup, personal_data, quality, secret_scan, source_mixing,
    toxicity,
)


def _benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def _labels(spark, docs):
    return docs.selectExpr("doc_id", "1 AS quality", "CASE WHEN doc_id = 1 THEN 1 ELSE 0 END AS toxic")


def _languages(docs):
    found = docs.select("doc_id", language_id.language_of(docs, language_id.learn_languages(docs)).alias("f"))
    return found.select("doc_id", "f.lang", "f.score")


def _toxicity(docs):
    model = toxicity.learn_toxicity(docs, _labels(docs.sparkSession, docs))
    return docs.select("doc_id", toxicity.toxicity(docs, model).alias("score"))


def _quality(docs):
    weights = quality.learn_quality(docs, _labels(docs.sparkSession, docs))
    rows = docs.select("doc_id", "source", "lang", quality.evidence(docs, weights).alias("evidence"))
    return quality.site_quality(rows, "evidence", "source", "lang").select("doc_id", "score")


def _personal(docs):
    return docs.select("doc_id", personal_data.personal_spans(docs, personal_data.learn_personal_data(docs, examples=100)).alias("s"))


def _html(docs):
    return docs.select("doc_id", html_text.main_text(docs, html_text.learn_layout(docs, "text"), "text").alias("t"))


PER_ROW = {
    "secrets": secret_scan.find_secrets,
    "mixing": source_mixing.mix_sources,
    "near duplicates": near_dedup.near_duplicates,
    "personal data": _personal,
    "next text": merkle.with_next_text,
    "language": _languages,
    "quality": _quality,
    "toxicity": _toxicity,
    "html": _html,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(make_docs, odd_rows, name):
    got = PER_ROW[name](make_docs(odd_rows)).collect()
    ids = lambda rows: sorted(str(r[0]) for r in rows)
    assert ids(got) == ids(odd_rows)
    assert not any(v is None for r in got for c, v in r.asDict().items() if c not in ("doc_id", "component"))


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_table(make_docs, odd_rows, name):
    assert PER_ROW[name](make_docs(odd_rows).where("false")).count() == 0


def test_stages_keep_columns_and_clean_rows(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumn("hit_words", F.lit("x"))
    bench = _benchmark(spark, [(1, "cat sat on the mat by the old red door then it"), (2, None), (3, "")])
    stages = {
        "language": (language_id.with_known_language, 7),
        "near duplicates": (near_dedup.without_near_duplicates, 9),
        "leaks": (lambda d: decontamination.without_leaks(d, bench), 11),
        "cut leaks": (lambda d: decontamination.without_leaks(d, bench, cut=True), 13),
        "personal data": (lambda d: personal_data.without_personal_data(d, examples=100), 13),
    }
    for name, (stage, kept) in stages.items():
        out = stage(docs)
        assert out.columns == docs.columns, name
        assert out.count() == kept, name
        assert stage(docs.where("false")).count() == 0, name
    assert language_id.with_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).where("lang IS NULL").isEmpty()
    assert source_mixing.mixed_documents(docs).columns == [*docs.columns, "copy"]
    assert source_mixing.mixed_documents(docs.where("false")).count() == 0
