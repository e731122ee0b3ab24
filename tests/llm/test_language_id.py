import itertools

import numpy as np
import pytest

from tests.llm.building import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tidewick.llm.kernels.crf import forward_backward
from tidewick.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 80, language), language)
        for i, language in enumerate([*SYLLABLES] * 40)
    ]
    invalid_rows = [
        (None, None, "dd"),
        (1, "123", "ee"),
        (2, generate_text(0, 9), None),
        (3, generate_text(1, 9), "und"),
    ]
    return fit_language_model(
        with_clashing_columns(
            documents(spark, [*rows, *invalid_rows, *[rows[0]] * 200])
        ),
        max_documents=30,
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    potential = rng.random((8, 3), np.float32)
    transitions = rng.standard_normal((3, 3), np.float32)
    offsets = np.array([0, 3, 3, 4, 8])
    expected_marginals = np.zeros((8, 3))
    expected_counts = np.zeros((3, 3))
    for indices in itertools.starmap(np.arange, itertools.pairwise(offsets)):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(indices))
        ]
        scores = [
            potential[indices, path].prod()
            * np.exp(transitions[path[:-1], path[1:]].sum())
            for path in paths
        ]
        for path, probability in zip(paths, scores / np.sum(scores)):
            expected_marginals[indices, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    marginals, transition_counts = forward_backward(potential, offsets, transitions)
    np.testing.assert_allclose(marginals, expected_marginals, atol=1e-5)
    np.testing.assert_allclose(transition_counts, expected_counts, atol=1e-5)


def test_model_learns_lexicons_and_favours_self_transitions(model):
    assert model.languages == [*SYLLABLES]
    assert (
        "ka" in model.lexicons[0].to_pylist()
        and "ka" not in model.lexicons[1].to_pylist()
    )
    assert model.weights[:3].argmax(axis=1).tolist() == [0, 1, 2]


def test_identifies_language_of_short_held_out_texts(spark, model):
    rows = [
        (i, generate_text(1000 + i, 1 + i % 9, language).title(), language)
        for i, language in enumerate([*SYLLABLES] * 60)
    ]
    predictions = collect_sorted_tuples(
        with_language(documents(spark, rows), model), "lang", "lang_pred"
    )
    assert np.mean([label == prediction for label, prediction in predictions]) > 0.98


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        ("cc", generate_text(7, 6, "cc") + " 42 " + generate_text(6, 6, "cc")),
        ("aa", generate_text(8, 3)),
        ("bb", generate_text(9, 5, "bb")),
    ]
    row = with_language(
        documents(spark, [(1, "\n".join(text for _, text in parts))]), model
    ).first()
    assert [
        (span.lang, row.text[span.start : span.start + span.length].strip())
        for span in row.spans
    ] == parts
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(12 / 20, abs=0.03))


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, model):
    rows = with_language(
        with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (70, "́ 12")])), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert (
            (row.lang_pred in model.languages)
            == any(map(str.isalpha, row.text or ""))
            == (row.score > 0)
        )
        assert 0 <= row.score <= 1 and row.result == "mine"
        assert sum(span.length for span in row.spans) == (
            0 if row.lang_pred == "und" else len(row.text)
        )


def test_filter_drops_texts_without_letters_or_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(5, 20, language) for language in SYLLABLES)
    docs = with_clashing_columns(
        documents(
            spark, [(1, generate_text(5, 9)), (2, mixed_text), (3, "1 + 1"), (4, None)]
        )
    )
    assert (
        filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "")])
    assert (
        collect_sorted_tuples(
            with_language(docs, empty_model), "lang_pred", "score", "spans"
        )
        == [("und", 0.0, [])] * 2
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(1,)]
    assert with_language(documents(spark, []), model).collect() == []
