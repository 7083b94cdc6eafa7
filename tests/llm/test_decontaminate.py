"""Tests for benchmark contamination detection against a brute-force n-gram reference."""

import random
import re

import pytest

from chatgauge.llm import decontaminate, frames
from chatgauge.llm.decontaminate import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    ascii_lower,
    generate_prose,
    to_sorted_tuples,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_search(doc_id, text, items, window_words):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(window_words, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1) if size}
        for i in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            hit_positions.update(range(i, i + size))
            item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
    )


def collect_contamination(spark, docs, items, overlap=OverlapConfig()):
    input_dfs = map(
        with_clashing_columns,
        (documents(spark, docs), make_df(spark, ITEMS_SCHEMA, items)),
    )
    return to_sorted_tuples(
        find_contamination(*input_dfs, overlap).select(*RESULT_COLUMNS).collect()
    )


def test_matching_ignores_case_and_punctuation_but_not_word_order(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [
        (1, "Zero: TWO, three_four (five) six-seven\neight nine ten ELEVEN!"),
        (2, "one two three four five six seven eight nine"),
        (3, "six seven eight nine ten one two three four five"),
    ]
    assert collect_contamination(spark, docs, [(9, item), (10, item), (10, item)]) == [
        (1, 11, list(range(1, 11)), ["10", "9"]),
        (2, 9, [], []),
        (3, 10, [], []),
    ]


@pytest.mark.parametrize(
    ("overlap", "broadcast_bytes"),
    [(OverlapConfig(), frames.MAX_BROADCAST_BYTES), (OverlapConfig(6, 2), -1)],
)
def test_finds_all_matches_with_and_without_broadcast_joins(
    spark, settings, monkeypatch, overlap, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_text(n_words):
        return " ".join(rng.choices(["a", "A,", "é", "É"], k=n_words))

    items = [(n, generate_text(rng.randrange(7, 16))) for n in range(25)]
    items += [
        (30, None),
        (31, "?!"),
        (32, "two words"),
        (None, "ONE"),
        (33, "ha " * 12),
    ]
    items += [
        (34, generate_prose(1, 60_000)[-200:]),
        (35, generate_prose(3)),
        (36, "école"),
    ]
    docs = [
        (n, generate_text(rng.randrange(90))) for n in range(100, 300)
    ] + EDGE_CASE_DOCUMENTS
    expected = to_sorted_tuples(
        reference_search(*doc, items, overlap.window_words) for doc in docs
    )
    assert collect_contamination(spark, docs, items, overlap) == expected


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(3, 5), OverlapConfig(4, 1)]
)
def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, overlap):
    monkeypatch.setattr(frames, "SIEVE_BLOCKS", 1)
    items = [(n, generate_prose(n, 30)) for n in range(20)]
    words = tokenize_words(generate_prose(0, 30))
    docs = [(n, " ".join(words[n : 2 * n])) for n in range(30)] + [
        (30, generate_prose(30))
    ]
    expected = to_sorted_tuples(
        reference_search(*doc, items, overlap.window_words) for doc in docs
    )
    assert collect_contamination(spark, docs, items, overlap) == expected


def test_search_scans_documents_once(spark, tmp_path, monkeypatch):
    scanned_files = []
    materialize = frames.materialize

    def materialize_spy(df):
        scanned_files.append(df.inputFiles())
        return materialize(df)

    for module in (frames, decontaminate):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    documents(spark, [(1, generate_prose(1)), (2, generate_prose(2))]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    clean_df = drop_contaminated(
        docs, make_df(spark, ITEMS_SCHEMA, [(1, generate_prose(1))])
    )
    assert [row.doc_id for row in clean_df.collect()] == [2]
    assert sum(docs.inputFiles()[0] in files for files in scanned_files) == 1


def test_drop_contaminated_distinguishes_rows_with_duplicate_ids(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    clean_df = drop_contaminated(
        docs,
        make_df(spark, ITEMS_SCHEMA, [(1, generate_prose(3)), (2, generate_prose(4))]),
    )
    expected = (
        row
        for row in docs.collect()
        if row.text not in (generate_prose(3), generate_prose(4))
    )
    assert clean_df.columns == docs.columns and to_sorted_tuples(
        clean_df.collect()
    ) == to_sorted_tuples(expected)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert collect_contamination(spark, [(1, "some text")], []) == [(1, 2, [], [])]
    assert collect_contamination(spark, [], [(1, "some text")]) == []
