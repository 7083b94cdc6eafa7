"""From raw documents to packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains the `documents`, `labels` and `benchmark` tables. Each stage takes a Spark
session, the previous stage's output, and that directory. Every stage except the last preserves its
input columns.

Three Parquet tables are written to `OUTPUT`: `documents` (the filtered, redacted documents),
`places` (the placement of each document chunk), and `sequences` (the packed token sequences).
"""

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.folders import exists, materialize
from chatgauge.llm.decontaminate import drop_contaminated
from chatgauge.llm.frames import read_corpus_table
from chatgauge.llm.packing import fill_sequences, pack_documents
from chatgauge.llm.quality import drop_low_quality, train_line_model
from chatgauge.llm.randomness import build_training_samples, train_randomness_model
from chatgauge.llm.secret_scan import redact_secrets
from chatgauge.llm.simhash import drop_near_duplicates
from chatgauge.llm.tokenizer import BytePairTokenizer
from chatgauge.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents using a model trained on `labels`."""
    training_dfs = (
        read_corpus_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_low_quality(docs, train_line_model(*training_dfs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute `n_chars`."""
    redacted_df = redact_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document chunk."""
    return pack_documents(docs, BytePairTokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("secret_scans", blank_out_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def _run_stages(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        yield docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage as Parquet."""
    *_, placements_df = _run_stages(spark, sf_dir)
    return placements_df


def save(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Run the pipeline and write `documents`, `places` and `sequences` to a new directory."""
    if exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    *_, docs, placements_df = _run_stages(spark, sf_dir)
    docs.write.parquet(f"{output}/documents")
    placements_df.write.parquet(f"{output}/places")
    fill_sequences(docs, placements_df, BytePairTokenizer()).write.parquet(
        f"{output}/sequences"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the three tables")
    arguments = parser.parse_args()
    save(build_session(), arguments.data_dir, arguments.output)
