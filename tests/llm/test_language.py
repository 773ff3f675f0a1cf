"""Tests for language identification: held-out accuracy and the effect of each evidence type on ambiguous text."""

import pytest

from gridtally.llm import jobs, language
from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    documents,
    ids,
    make_edge_case_documents,
    generate_prose,
    stored,
    table,
)
from tests.results import collect_by_key

EVIDENCE_SCHEMA = "doc_id long, text string, address string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    """A model trained on two synthetic languages with equal trigram counts; ``ok`` is equally likely in both."""
    rows = [(1, "ok abc " * 50, "de-AT", None, 0), (2, "ok xyz " * 50, "EN", None, 0)]
    return language.train_text_model(table(spark, rows, DOCUMENT_COLUMNS))


def test_identifies_language_of_held_out_documents(spark, medium_extract):
    docs_df = jobs.read(spark, medium_extract, "documents")
    labels = stored(medium_extract, "documents", "doc_id", "lang")
    trained_model = language.train_text_model(
        docs_df.filter("doc_id % 2 = 0"), sample_size=300
    )
    held_out_df = language.extract_document_evidence(docs_df.filter("doc_id % 2 = 1"))
    predictions = language.identify_languages(held_out_df, trained_model).collect()
    assert (
        sum(row.accepted and row.language == labels[row.doc_id] for row in predictions)
        >= 0.99 * len(predictions)
        > 400
    )


def test_job_classifies_documents_and_pages(spark, small_extract):
    pages = stored(small_extract, "pages", "page_id", "html")
    labels = {
        (doc_id, None): lang
        for doc_id, lang in stored(small_extract, "documents", "doc_id", "lang").items()
    }
    labels |= {
        (None, page_id): html.partition('lang="')[2][:2]
        for page_id, html in pages.items()
    }
    predictions = collect_by_key(
        jobs.language_id(spark, small_extract), ("doc_id", "page_id"), "language"
    )
    assert predictions.keys() == labels.keys()
    assert len(predictions.items() & labels.items()) >= 0.98 * len(labels)


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    german, english = "abc " * 20, "xyz " * 20
    context_rows = [
        (None, german, "http://www.one.com/a", None),
        (None, english, "http://www.two.com/a", None),
    ] * 60
    context_rows += [
        (None, english, "http://en.one.com", None),
        (None, german, "http://www.three.com", None),
    ] * 12
    cases = [
        ("ok", None, None, ("en", False)),
        ("ok", None, "en-GB", ("en", True)),
        ("ok", "http://new.example.de/", None, ("de", True)),
        ("ok", "https://new.co.uk:8080/", None, ("en", True)),
        ("ok", "http://new.two.com/", None, ("en", True)),
        ("ok", "http://new.one.com/", None, ("de", True)),
        ("ok", "http://en.one.com/b", None, ("en", False)),
        (english, "http://www.one.com/b", "de", ("en", True)),
        (
            "совсем другой язык и другие буквы",
            "http://www.one.com/c",
            "de",
            ("und", False),
        ),
    ]
    evidence_df = table(
        spark,
        context_rows + [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)],
        EVIDENCE_SCHEMA,
    )
    result_df = language.identify_languages(evidence_df, model).filter(
        "doc_id IS NOT NULL"
    )
    assert collect_by_key(result_df, "doc_id", "language", "accepted") == {
        doc_id: case[3] for doc_id, case in enumerate(cases)
    }


def test_breaks_ties_by_language_code_and_applies_declared_language_odds(spark, model):
    def predict(declared):
        return language.identify_languages(
            table(spark, [(1, "ok " * 20, None, declared)], EVIDENCE_SCHEMA), model
        ).first()

    assert predict(None)[1:3] == ("de", pytest.approx(0.5))
    assert predict("en")[1:3] == ("en", pytest.approx(20 / 21))


def test_filter_on_accepted_is_pushed_down_to_scan(spark, model, capsys):
    evidence_df = table(
        spark,
        [(1, "abc " * 20, "one.com", None), (2, "", "one.com", None)],
        EVIDENCE_SCHEMA,
    )
    accepted_df = language.identify_languages(evidence_df, model).filter("accepted")
    accepted_df.explain("formatted")
    assert "EqualTo(accepted,true)" in capsys.readouterr().out
    assert collect_by_key(accepted_df, "doc_id", "language") == {1: "de"}


def test_extracts_declared_language_from_html(spark):
    rows = [
        (1, None, "<HTML class=a LANG='fr-CA'><script>code</script><p>Texte"),
        (
            2,
            None,
            '<html><meta content="de" http-equiv="Content-Language"><p lang="en">Text',
        ),
        (3, None, None),
    ]
    evidence_df = language.extract_page_evidence(
        table(spark, rows, "page_id long, url string, html string")
    )
    assert collect_by_key(evidence_df, "page_id", "declared", "text") == {
        1: ("fr", "Texte"),
        2: ("de", "Text"),
        3: (None, ""),
    }


def test_filter_keeps_only_requested_languages(spark):
    rows = [
        (doc_id, generate_prose(20, doc_id, lang), lang, "crawl", 0)
        for doc_id, lang in enumerate(["en", "de", "es"] * 2)
    ]
    docs_df = table(spark, rows, DOCUMENT_COLUMNS)
    assert sorted(
        ids(
            language.filter_by_language(
                docs_df, language.train_text_model(docs_df), ["de", "es"]
            )
        )
    ) == [1, 2, 4, 5]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    predictions = language.identify_languages(
        language.extract_document_evidence(docs_df), language.train_text_model(docs_df)
    ).collect()
    assert sorted(
        row.doc_id or 0 for row in predictions if row[1:4] == ("en", 1.0, True)
    ) == [0, 1, 5, 6, 7, 7, 8]
    assert sorted(
        row.doc_id or 0 for row in predictions if row[1:4] == ("und", 0.0, False)
    ) == [0, 2, 3, 4]


def test_handles_empty_input(spark):
    docs_df = documents(spark, {})
    assert language.identify_languages(
        language.extract_document_evidence(docs_df), language.train_text_model(docs_df)
    ).isEmpty()
