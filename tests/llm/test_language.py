from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chartfold.llm import language_model, markup
from chartfold.llm.language import identify_languages, extract_page_signals
from chartfold.llm.language_model import LanguageModel, fit_language_model
from tests.llm import corpus

SYLLABLES = {
    "de": "ung sch ein ber lich ü der",
    "en": "the ing wh of ly and",
    "fr": "eau é le ment oi que",
}
LABELLED_TEXT_SCHEMA = "lang STRING, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (lang, corpus.generate_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    return fit_language_model(
        corpus.create_df(
            spark,
            [*rows, (None, "text"), ("xx", None), ("xx", "12")],
            LABELLED_TEXT_SCHEMA,
        )
    )


def make_page(
    url: str | None, declared_lang: str | None = None, text_lang: str | None = None
) -> tuple:
    """Build a synthetic ``(url, html)`` page. Without ``text_lang``, its text has no letters."""
    text = corpus.generate_text(url, 30, SYLLABLES[text_lang]) if text_lang else "404"
    return (
        url,
        f"<html{f' lang={declared_lang}' if declared_lang else ''}><p>{text}</p>",
    )


def test_extracts_visible_text_declared_language_and_host(spark):
    def evaluate(column_func, *values: str | None) -> tuple:
        return (
            spark.range(1)
            .select(*(column_func(lit(value).cast("string")) for value in values))
            .first()
        )

    html = '<nav>a</nav><SCRIPT>x="</p>"</script><!-- <p>b -->c&amp;d<br>1 < 2<style>e'
    assert evaluate(markup.visible_text, html)[0].split() == ["c", "d", "1", "<", "2"]
    meta = '<meta http-equiv="Content-Language" content="fr">'
    assert evaluate(
        markup.declared_language, "<HTML xml:lang='DE-at'>", meta, "<p lang=en>", None
    ) == ("de", "fr", None, None)
    urls = (
        "HTTPS://me@WWW.Example.DE.:80/a@b",
        "example.org?q",
        "/path",
        "file:///x",
        None,
    )
    assert evaluate(markup.host_of, *urls) == (
        "www.example.de",
        "example.org",
        None,
        None,
        None,
    )


def test_signals_are_weighted_by_observed_reliability(cluster, model):
    text_pages = [
        make_page(f"//site{n}.{lang}/", lang, lang)
        for lang in ("de", "fr")
        for n in range(30)
    ]
    text_pages += [make_page(f"//site{n}.com/", "en", "en") for n in range(90)]
    text_pages += [make_page(f"//www.paris.com/{n}", "zz", "fr") for n in range(30)]
    text_pages += [make_page(f"//berlin.paris.com/{n}", None, "de") for n in range(15)]
    cases = [
        (make_page("//new.de/"), "de"),
        (make_page("//new.com/"), "en"),
        (make_page("//new.paris.com/"), "fr"),
        (make_page("//berlin.paris.com/new"), "de"),
        (make_page(None, "de"), "de"),
        (make_page(None, "zz"), "fr"),
        (make_page("//www.paris.com/new", "en", "de"), "de"),
        (make_page(None), "und"),
        ((None, None), "und"),
    ]
    rows = [
        (n, *page) for n, page in enumerate([page for page, _ in cases] + text_pages)
    ]
    predictions = sorted(
        identify_languages(
            extract_page_signals(corpus.create_df(cluster, rows, PAGES_SCHEMA)),
            model,
            ["page_id"],
        ).collect()
    )
    assert [row.language for row in predictions[: len(cases)]] == [
        lang for _, lang in cases
    ]
    assert all(
        row.language == row.text_language and row.confidence > 0.99
        for row in predictions[len(cases) :]
    )
    assert (
        0.5 < predictions[0].confidence < 0.99 and predictions[0].text_language == "und"
    )


def test_predicts_language_for_every_edge_case_row(spark, model):
    rows = [(doc_id, text, text) for doc_id, text in corpus.make_edge_case_documents()]
    signals_df = extract_page_signals(
        corpus.with_conflicting_columns(
            corpus.create_df(spark, rows, PAGES_SCHEMA), "host", "language"
        )
    )
    predictions_df = identify_languages(
        signals_df, model, ["page_id", "row", "language"]
    )
    assert predictions_df.columns == [
        "page_id",
        "row",
        "language",
        "confidence",
        "text_language",
    ]
    assert Counter(row[:2] for row in predictions_df.collect()) == Counter(
        (row[0], "mine") for row in rows
    )
    assert predictions_df.filter("confidence BETWEEN 0 AND 1").count() == len(rows)
    assert identify_languages(signals_df.limit(0), model, ["page_id"]).collect() == []

    untrained_model = fit_language_model(
        corpus.create_df(spark, [], LABELLED_TEXT_SCHEMA)
    )
    assert {
        row.language
        for row in identify_languages(
            signals_df, untrained_model, ["page_id"]
        ).collect()
    } == {"und"}


def test_fit_enforces_max_languages(spark, model, monkeypatch):
    assert model.languages == tuple(SYLLABLES)
    monkeypatch.setattr(language_model, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            corpus.create_df(
                spark, [("a", "text"), ("b", "text")], LABELLED_TEXT_SCHEMA
            )
        )


def test_model_is_accurate_on_short_held_out_texts(spark, sample_source):
    docs = spark.read.parquet(f"{sample_source}/documents.parquet")
    model = fit_language_model(docs.filter("doc_id % 4 != 0"))
    test_rows = docs.filter("doc_id % 4 = 0").collect()
    predictions = [
        model.languages[model.log_likelihoods(row.text[:80].encode()).argmax()]
        for row in test_rows
    ]
    assert (
        np.mean(
            [prediction == row.lang for prediction, row in zip(predictions, test_rows)]
        )
        >= 0.95
    )
