"""Tests for language identification on synthetic sentences and the sample corpus."""

import pytest
from pyspark.sql import functions as F

from chatgauge.llm.frames import read_corpus_table
from chatgauge.llm.language_id import identify_languages, train_language_model
from chatgauge.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    with_clashing_columns,
)

EXAMPLES = [
    (
        "en",
        "the quick brown fox jumps over the lazy dog as the children watch through the window",
    ),
    (
        "en",
        "we thought that they would walk with us, but the weather was not what they wanted",
    ),
    (
        "de",
        "der schnelle braune Fuchs springt über den faulen Hund, die Kinder schauen nicht zu",
    ),
    ("ru", "быстрая рыжая лиса прыгает через ленивую собаку, пока дети смотрят в окно"),
    ("uk", "швидка руда лисиця стрибає через ледачого пса, її діти дивляться у вікно"),
    ("ja", "すばやい茶色の狐がのろまな犬を飛び越える"),
    ("hi", "तेज़ भूरी लोमड़ी आलसी कुत्ते के ऊपर कूदती है"),
    (None, "unlabelled"),
    ("none", None),
]


def make_examples_df(spark, rows):
    return with_clashing_columns(make_df(spark, "lang STRING, text STRING", rows))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_examples_df(spark, EXAMPLES))


def collect_language_predictions(spark, model, texts, **options):
    return identify_languages(
        documents(spark, enumerate(texts)), model, **options
    ).collect()


def extract_spans(row):
    return [(span.lang, row.text[span.start : span.end]) for span in row.spans]


def test_segments_mixed_text_and_predicts_dominant_language(spark, model):
    segments = [
        ("en", "The children thought that they would watch the weather"),
        ("de", "DIE KINDER schauen über den schnellen Fuchs"),
        ("ru", "рыжая"),
        ("ja", "狐が飛び越える"),
        ("hi", "भूरी लोमड़ी"),
        ("uk", "її діти"),
    ]
    (row,) = collect_language_predictions(
        spark, model, ["😀 " + " — 42. ".join(text for _, text in segments)]
    )
    assert extract_spans(row) == segments
    assert row.lang_pred == "en" and 0.3 < row.score < 0.5


def test_switch_penalty_suppresses_span_for_single_foreign_word(spark, model):
    text = "the children watch the Fuchs through the window"
    assert extract_spans(*collect_language_predictions(spark, model, [text])) == [
        ("en", text)
    ]
    assert ("de", "Fuchs") in extract_spans(
        *collect_language_predictions(spark, model, [text], switch_penalty=0.5)
    )


def test_text_without_letters_is_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    rows = collect_language_predictions(
        spark, model, [None, "", "12 + 3 = 15 😀", "\u0301", "καλημέρα"]
    )
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 4 + [
        ("en", 0.0)
    ]


def test_edge_case_predictions_depend_only_on_text(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)).withColumn(
        "lang", F.lit("xx")
    )
    coalesced_df = identify_languages(docs.coalesce(1), model).select(
        "text", "lang_pred", "score"
    )
    repartitioned_df = identify_languages(docs.repartition(9), model).select(
        *coalesced_df.columns
    )
    rows = coalesced_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and set(rows) == set(
        repartitioned_df.collect()
    )
    assert all(
        row.lang_pred in {*model.languages, "und"} and 0 <= row.score <= 1
        for row in rows
    )


def test_model_without_training_examples_predicts_undetermined(spark):
    empty_model = train_language_model(make_examples_df(spark, []))
    rows = collect_language_predictions(spark, empty_model, ["some text", None])
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 2
    assert collect_language_predictions(spark, empty_model, []) == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_model(make_examples_df(spark, EXAMPLES), max_languages=3)


def test_held_out_accuracy_exceeds_threshold(spark, sample):
    ground_truth_df = read_corpus_table(spark, sample, "documents")
    held_out_rows = (
        document_languages(spark, sample)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang_pred == row.lang for row in held_out_rows)
        > 0.98 * len(held_out_rows)
        > 250
    )
