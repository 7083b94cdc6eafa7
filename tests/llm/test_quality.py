"""Tests for line-based document quality filtering. The low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chatgauge.llm.columns import is_held_out
from chatgauge.llm.frames import read_corpus_table
from chatgauge.llm.quality import (
    DEFAULT_LINE_MODEL,
    drop_low_quality,
    evaluate_quality,
    train_line_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    generate_prose,
    split_on_whitespace,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_menu_text(seed, n_words=10):
    return " | ".join(generate_prose(seed, n_words).replace(".", "").split())


def collect_quality_results(spark, texts):
    return evaluate_quality(
        documents(spark, enumerate(texts)), DEFAULT_LINE_MODEL
    ).collect()


def test_counts_match_reference_implementation(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "A ",
        "b\n",
        "\n",
        "é#",
        " ",
        "\r",
        "<😀> ",
        "c\t",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(130)))) for n in range(400)
    ]
    rows += EDGE_CASE_DOCUMENTS
    result_df = evaluate_quality(
        with_clashing_columns(documents(spark, rows)), DEFAULT_LINE_MODEL
    )
    expected = [(doc_id, "extra", *reference_counts(text)) for doc_id, text in rows]
    assert result_df.select("doc_id", "verdict", *COUNT_COLUMNS).collect() == expected
    assert result_df.where("kept AND base_failed").isEmpty()


def test_thresholds_are_inclusive(spark):
    def make_text_with_repeats(phrase_length):
        phrase = [f"r{n}" for n in range(phrase_length)]
        return " ".join(
            phrase + [f"w{n}" for n in range(100 - 2 * phrase_length)] + phrase
        )

    rows = collect_quality_results(
        spark,
        [
            generate_prose(0, 49),
            generate_prose(0, 50),
            make_text_with_repeats(25),
            make_text_with_repeats(26),
        ],
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_content_share_determines_whether_document_is_kept(spark):
    mostly_content = f"{generate_menu_text(1)}\n\n{generate_prose(2, 90)}\n© 2024 Made Up. All rights reserved."
    mostly_boilerplate = "\n".join(
        [*(generate_menu_text(seed, 30) for seed in range(4)), generate_prose(9, 60)]
    )
    unpunctuated = " ".join(generate_prose(3).replace(".", "").split())
    content_row, boilerplate_row, unpunctuated_row = collect_quality_results(
        spark, [mostly_content, mostly_boilerplate, unpunctuated]
    )
    assert (content_row.boilerplate_lines, content_row.kept) == ([0, 5], True)
    assert (
        content_row.content_share
        == len("".join(generate_prose(2, 90).split())) / content_row.word_chars
    )
    assert (
        boilerplate_row.boilerplate_lines,
        boilerplate_row.base_failed,
        boilerplate_row.kept,
    ) == ([0, 1, 2, 3], False, False)
    assert unpunctuated_row.kept


def test_ambiguous_line_is_classified_by_adjacent_lines(spark):
    in_prose, in_menu = collect_quality_results(
        spark,
        [
            f"{generate_prose(1, 20)}\nContact\n{generate_prose(2, 20)}",
            f"{generate_menu_text(1)}\nContact\n{generate_menu_text(2)}",
        ],
    )
    assert (in_prose.boilerplate_lines, in_menu.boilerplate_lines) == ([], [0, 1, 2])


def test_trained_model_generalizes_to_held_out_documents(spark, sample):
    docs_df, labels_df = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = train_line_model(
        docs_df, labels_df.where(~is_held_out(2)), max_examples=150
    )
    held_out_df = evaluate_quality(docs_df, model).join(
        labels_df.where(is_held_out(2)), "doc_id"
    )
    by_label = held_out_df.where("NOT base_failed").groupBy("quality")
    keep_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_edge_case_labels_yield_finite_weights_and_empty_labels_yield_default_model(
    spark,
):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    labels = [
        (1, 1),
        (8, 0),
        (9, 1),
        (9, 1),
        (10, 0),
        (10, 1),
        (None, 0),
        (4, None),
        (99, 1),
    ]
    model = train_line_model(
        docs_df, with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels))
    )
    assert (
        np.isfinite(model.weights).all()
        and (model.weights != DEFAULT_LINE_MODEL.weights).any()
    )
    untrained_model = train_line_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert (np.vstack(untrained_model) == np.vstack(DEFAULT_LINE_MODEL)).all()


def test_drop_low_quality_preserves_passing_rows_and_columns(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    expected = [row for row in docs_df.collect() if not reference_counts(row.text)[-1]]
    assert drop_low_quality(docs_df, DEFAULT_LINE_MODEL).collect() == expected
    assert collect_quality_results(spark, []) == []
