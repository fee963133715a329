"""Tests for language identification on synthetic languages and held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from starmart.errors import InputError
from starmart.llm.language import identify_languages, train_language_model, viterbi
from starmart.llm.queries import document_languages
from starmart.llm.scripts import WordBatch
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_colliding_columns

SYLLABLES = {
    "aa": ["ka", "mi", "to", "ra", "nu", "se"],
    "bb": ["sch", "en", "ung", "ter", "ö", "ka"],
    "cc": ["на", "по", "ст", "ов", "ли"],
    "dd": ["कि", "मा", "रु", "त"],
}


def generate_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, 80, n), language)
        for language in SYLLABLES
        for n in range(1, 6)
    ]
    rows += [
        (9, generate_language_text("aa", 900), None),
        (9, None, "aa"),
        (9, "12 + 3", "digits"),
    ]
    return train_language_model(with_colliding_columns(make_documents(spark, rows)))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(5)
    lengths = np.array([0, 5, 1, 6, 0, 3, 6, 2] * 5)
    scores = rng.normal(size=(3, lengths.sum()))
    scores[0, ::4] = -np.inf
    offsets = np.cumsum(lengths)[:-1]
    for path, emissions in zip(
        np.split(viterbi(scores, lengths, 1.0), offsets), np.hsplit(scores, offsets)
    ):

        def score_path(states):
            num_switches = np.count_nonzero(np.diff(states))
            return (
                sum(emissions[state, i] for i, state in enumerate(states))
                - num_switches
            )

        assert score_path(path) == pytest.approx(
            max(map(score_path, product(range(3), repeat=len(path))))
        )


def test_words_split_at_script_boundaries_and_keep_combining_marks():
    texts = ["😀 abcдом, 漢字かな", "", "\u0301e\u0301 किमा9x"]
    words = WordBatch(texts)
    text_indices = np.repeat(range(3), words.counts)
    tokens = [
        texts[t][s : s + n] for t, s, n in zip(text_indices, words.start, words.length)
    ]
    assert tokens == ["abc", "дом", "漢字", "かな", "e\u0301", "किमा", "x"]


def test_labels_each_span_of_mixed_language_text(spark, model):
    first_part = f"{generate_language_text('aa', 20)} {generate_language_text('bb', 1)} {generate_language_text('aa', 20, seed=1)}"
    parts = [
        (first_part, "aa"),
        (generate_language_text("bb", 12), "bb"),
        (generate_language_text("cc", 1), "cc"),
    ]
    parts.append((generate_language_text("dd", 5), "dd"))
    text = "😀 " + ". ".join(part for part, _ in parts)
    (row,) = identify_languages(make_documents(spark, [(1, text)]), model).collect()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == parts
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.8


def test_edge_case_rows_get_a_known_language_only_if_they_contain_letters(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 😀 \u0301"), (2, "漢字")]
    result = identify_languages(
        with_colliding_columns(make_documents(spark, rows)), model
    ).collect()
    assert model.languages == list(SYLLABLES)
    for (doc_id, text), row in zip(rows, result, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert row.doc_id == doc_id and row.lang_pred in (
            SYLLABLES if has_letter else ["und"]
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == has_letter == bool(row.spans)


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    df = make_documents(spark, [(1, "text")])
    assert identify_languages(df, train_language_model(df)).collect() == [
        (1, "und", 0.0, [])
    ]
    with pytest.raises(InputError, match="more than 1 languages"):
        train_language_model(
            make_documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


def test_accuracy_on_held_out_documents(spark, medium_folder):
    labels = spark.read.parquet(f"{medium_folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    result = document_languages(spark, medium_folder).join(labels, "doc_id").toPandas()
    held_out = result[result.held_out]
    assert 0.28 < len(held_out) / len(result) < 0.39
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
