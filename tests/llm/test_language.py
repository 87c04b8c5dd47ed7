"""Language identification tests using synthetic languages."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tillbook.llm import characters
from tillbook.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    ngram_counts,
)

SCHEMA = "doc_id long, text string, lang string"
# The second language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ba de ki lo mu ran sel"),
    ("bb", "sch ung ver ach ein zu ö"),
    ("bb", "жу ни ко ра ст ве ль"),
]
UNKNOWN_SYLLABLES = "χα λι πο θε νυ"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, rng.randint(20, 200), syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES * 40
    ]
    mislabelled = (1, generate_text(rng, 300, LANGUAGE_SYLLABLES[0][1]), "bb")
    unusable = [
        (2, None, "cc"),
        (3, "123", "cc"),
        (4, generate_text(rng, 50, UNKNOWN_SYLLABLES), None),
    ]
    return fit_language_model(
        create_documents_df(spark, [*rows, *rows[:9], mislabelled, *unusable], SCHEMA)
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    samples = [
        (lang, generate_text(rng, n_words, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for n_words in (2, 30, 300, 200_000)
    ]
    rows = [(doc_id, text, "wrong") for doc_id, (_, text) in enumerate(samples)]
    predictions_df = identify_languages(
        create_documents_df(spark, rows, SCHEMA), model
    ).drop("score")
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, lang, False) for doc_id, (lang, _) in enumerate(samples)
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1


def test_drops_unknown_languages_and_texts_without_letters(spark, model):
    rng = random.Random(3)
    docs = create_documents_df(
        spark,
        list(
            enumerate(
                [
                    generate_text(rng, 99, LANGUAGE_SYLLABLES[2][1]),
                    generate_text(rng, 99, UNKNOWN_SYLLABLES),
                    None,
                    "1 + 1",
                ]
            )
        ),
    )
    assert to_multiset(drop_unidentified(docs, model)) == to_multiset(
        docs.filter("doc_id = 0")
    )


def test_returns_valid_predictions_for_edge_cases(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert to_multiset(
        row for row in predictions if row.lang_pred == "und"
    ) == to_multiset((n, "und", 0.0, True) for n in (0, 1, 2, 5))


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(random.Random(4), 300)
    expected = ngram_counts(text)
    monkeypatch.setattr(characters, "_STRETCH", 7)
    assert np.array_equal(ngram_counts(text), expected)


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "text", None)], [(1, "und", 0.0, False)])]
)
def test_no_labelled_training_data(spark, rows, expected):
    docs = create_documents_df(spark, rows, SCHEMA)
    assert to_multiset(
        identify_languages(docs, fit_language_model(docs))
    ) == to_multiset(expected)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            create_documents_df(spark, [(1, "text", lang) for lang in "abc"], SCHEMA),
            max_languages=2,
        )
