from __future__ import annotations

import numpy as np
import pytest

from isohyet.llm import jobs, language
from tests.building import values
from tests.comparing import run_duckdb_query
from tests.llm.corpora import documents, generate_text

# Syllables for each synthetic language.
SYLLABLES = {"xa": "ka lo mi ru ta", "xb": "sch ün ge ber ta", "xc": "ом на ри ста ко"}
EXAMPLES = [
    (n, generate_text(n, 25, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 6)
]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    return language.fit(
        documents(spark, [*EXAMPLES, (90, generate_text(1), None), (91, "123", "xd")]),
        ridge=0.1,
    )


def test_predicts_language_of_held_out_documents(spark, sample_source):
    accuracy_sql = "SELECT avg((lang_pred = lang)::INTEGER) FROM result JOIN documents USING (doc_id) WHERE held_out"
    predictions_df = jobs.language_predictions(spark, sample_source)
    assert (
        run_duckdb_query(sample_source, accuracy_sql, result=predictions_df)[0][
            0
        ].as_py()
        > 0.97
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    def extract_ngrams(text):
        data = f" {text} ".encode()
        return {
            data[start : start + n]
            for n in range(1, 5)
            for start in range(len(data) - n + 1)
        }

    def cosine_kernel(a, b):
        return len(a & b) / (len(a) * len(b)) ** 0.5

    train_ngrams = [extract_ngrams(text) for _, text, _ in EXAMPLES]
    gram_matrix = np.array(
        [[cosine_kernel(a, b) for b in train_ngrams] for a in train_ngrams]
    )
    labels = [[lang == name for name in SYLLABLES] for *_, lang in EXAMPLES]
    coefficients = np.linalg.solve(
        gram_matrix + 0.1 * np.eye(len(train_ngrams)), labels
    )
    test_texts = [
        generate_text("new", 8, syllables) for syllables in SYLLABLES.values()
    ]
    similarities = np.array(
        [
            [cosine_kernel(extract_ngrams(text), b) for b in train_ngrams]
            for text in test_texts
        ]
    )
    expected_scores = (similarities @ coefficients).max(axis=1)
    _, languages, scores = zip(
        *values(
            language.detect_language(documents(spark, enumerate(test_texts)), model)
        )
    )
    assert list(languages) == model.languages == list(SYLLABLES)
    assert scores == pytest.approx(expected_scores, abs=0.02)


def test_detection_uses_full_text_and_ignores_non_letters(spark, model):
    mixed_text = f"{generate_text(1, 3000, SYLLABLES['xa'])} {generate_text(2, 9000, SYLLABLES['xb'])}"
    texts = [mixed_text, "12 ½ ?!", None, "СТАКО"]
    predictions_df = language.detect_language(documents(spark, enumerate(texts)), model)
    assert [lang for _, lang, _ in values(predictions_df)] == ["xb", "und", "und", "xc"]


def test_predicts_undetermined_without_labeled_examples(spark):
    docs_df = documents(spark, [(1, generate_text(1), None)])
    assert values(language.detect_language(docs_df, language.fit(docs_df))) == [
        (1, "und", 0)
    ]
