"""Tests for language ID signals, in isolation and in conflict. Pages and hosts are synthetic."""

import pytest

from storeline.llm import jobs
from storeline.llm.language_id import identify_languages, train_language_model
from storeline.llm.markup import extract_declared_language
from storeline.sources.files import create_literal_df
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, collect_tuples

SITES = {"en": "www.plain.com", "de": "a.haus.com", "fr": "www.maison.org"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return train_language_model(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, *make_edge_case_rows()])
        )
    )


def classify_pages(spark, model, cases: list[tuple]) -> list:
    """Classify (url, html) cases within a corpus of 40 English, 10 German and 10 French pages."""
    background_pages = [
        (f"https://{SITES[lang]}/{n}", generate_text(f"page {n}", lang=lang))
        for lang, num_pages in {"en": 40, "de": 10, "fr": 10}.items()
        for n in range(num_pages)
    ]
    rows = [(n, *page) for n, page in enumerate([*cases, *background_pages])]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, jobs.SCHEMAS["pages"])
    )
    return (
        identify_languages(pages_df, model).orderBy("page_id").collect()[: len(cases)]
    )


def test_strongest_signal_determines_language(spark, model):
    cases = {
        ("https://a.haus.com/new", ""): "de",
        ("HTTP://user@B.Haus.com.:80/x?y=a.fr", None): "de",
        ("https://unseen.fr/", ""): "fr",
        (
            "https://www.plain.com/",
            f"<html lang=en>{generate_text(1, 100_000, 'fr')}",
        ): "fr",
        (None, "<html lang='DE-at'>"): "de",
        ("::", "<html lang=xx>"): "en",
    }
    assert [row.lang for row in classify_pages(spark, model, list(cases))] == list(
        cases.values()
    )


def test_priors_use_hierarchical_smoothing(spark, model):
    host_result, null_result, duplicate_result = classify_pages(
        spark, model, [("//a.haus.com", ""), (None, None), (None, None)]
    )
    suffix_prior = (10 + 10 * 11 / 63) / (50 + 10)
    domain_prior = (10 + 10 * suffix_prior) / (10 + 10)
    assert host_result.confidence == pytest.approx((10 + 10 * domain_prior) / (10 + 10))
    assert (
        null_result[2:]
        == duplicate_result[2:]
        == ("en", pytest.approx(41 / 63), None, None, None, None)
    )


def test_extracts_declared_language():
    assert extract_declared_language('<html xml:lang="pt_BR">') == "pt"
    assert (
        extract_declared_language(
            '<html lang=""><meta http-equiv="Content-Language" content="fr">'
        )
        == "fr"
    )
    assert extract_declared_language('<!-- <html lang="de"> --><p lang="es">') is None


def test_empty_input_and_empty_training_set(spark, model):
    pages_df = create_literal_df(spark, [(None, "u", "text")], jobs.SCHEMAS["pages"])
    assert identify_languages(pages_df.limit(0), model).isEmpty()
    untrained_model = train_language_model(create_documents_df(spark, []))
    assert collect_tuples(
        identify_languages(pages_df, untrained_model), "lang", "confidence"
    ) == [("und", 1.0)]


def test_fixture_predictions_match_held_out_label_in_url_path(spark):
    predictions = collect_tuples(
        jobs.page_languages(spark, get_dataset_dir("sf0.01")), "url", "lang"
    )
    assert sum(url.split("/")[3] == lang for url, lang in predictions) > 0.99 * len(
        predictions
    )
