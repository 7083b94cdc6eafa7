"""Pipeline tests on a synthetic corpus with one injected defect of each kind and a fake secret."""

import runpy

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from chatgauge.folders import materialize
from chatgauge.llm.frames import read_corpus_table
from chatgauge.llm.packing import fill_sequences, pack_documents
from chatgauge.llm.tokenizer import BytePairTokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    generate_prose,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_prose(50, 20)
INJECTED_DOCUMENTS = [
    (100, generate_prose(60)),
    (101, " | ".join(generate_prose(61).split())),
    (102, generate_prose(62, 3_000)),
    (103, generate_prose(62, 3_000) + " Edited."),
    (104, f"{generate_prose(63)} {BENCHMARK_ITEM}"),
    (105, f"{generate_prose(64)} Use x9Qz7LmW2vRt8KpY4nBc6HdJ today."),
]


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.lit("test"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id BIGINT, text STRING", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the pipeline's input rows, followed by the output rows of each stage."""
    labels = [(100, 1), (101, 0), (102, 1), (None, None)]
    tmp_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_corpus(
        spark,
        tmp_dir,
        INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
        labels,
        [(1, BENCHMARK_ITEM), (2, None)],
    )
    stage_dfs = [read_corpus_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return [df.collect() for df in stage_dfs]


def ids(rows):
    return sorted((row.doc_id for row in rows), key=str)


def test_each_filter_removes_only_its_target_documents(outputs):
    raw, quality_filtered, deduplicated, decontaminated = outputs[:4]
    assert ids(quality_filtered) == [
        -(2**63),
        10,
        10,
        10,
        100,
        102,
        103,
        104,
        105,
        9,
        None,
    ]
    assert ids(deduplicated) == [-(2**63), 10, 10, 100, 102, 104, 105, 9, None]
    assert ids(decontaminated) == [-(2**63), 10, 10, 100, 102, 105, 9, None]
    assert set(decontaminated) < set(deduplicated) < set(quality_filtered) < set(raw)


def test_redaction_changes_only_the_secret(outputs):
    decontaminated, redacted = outputs[3:5]
    (changed,) = set(redacted) - set(decontaminated)
    assert (
        len(redacted) == len(decontaminated)
        and changed.__fields__ == outputs[0][0].__fields__
    )
    assert changed.text == f"{generate_prose(64)} Use [REDACTED] today."
    assert changed.n_chars == len(changed.text)


def test_every_retained_document_is_packed(outputs):
    assert ids(chunk for chunk in outputs[5] if chunk.token_start == 0) == ids(
        outputs[4]
    )


def test_cli_writes_redacted_documents_and_their_tokens(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, INJECTED_DOCUMENTS[::5], [], [])
    output_dir = tmp_path / "packed"
    monkeypatch.setattr("chatgauge.session.build_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", data_dir, str(output_dir)])
    runpy.run_path(corpus_pipeline.__file__, run_name="__main__")

    docs, placements, (sequence,) = (
        spark.read.parquet(str(output_dir / table)).collect()
        for table in ("documents", "places", "sequences")
    )
    expected_texts = {
        100: generate_prose(60),
        105: f"{generate_prose(64)} Use [REDACTED] today.",
    }
    assert {row.doc_id: row.text for row in docs} == expected_texts
    decode = BytePairTokenizer().encoding.decode
    assert expected_texts == {
        chunk.doc_id: decode(
            sequence.tokens[chunk.offset : chunk.offset + chunk.n_tokens - 1]
        )
        for chunk in placements
    }


def test_fill_sequences_rejects_unredacted_text_for_redacted_plan(spark):
    tokenizer = BytePairTokenizer()
    redacted_df = documents(
        spark,
        [INJECTED_DOCUMENTS[0], (105, f"{generate_prose(64)} Use [REDACTED] today.")],
    )
    placements_df = pack_documents(redacted_df, tokenizer)
    with pytest.raises(
        SparkRuntimeException, match="document 105 lacks its planned text"
    ):
        fill_sequences(
            documents(spark, INJECTED_DOCUMENTS), placements_df, tokenizer
        ).collect()


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
