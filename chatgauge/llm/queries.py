"""Named corpus queries. Each applies one operator to a full table in the `data_dir` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.llm import chat_format, url_filter
from chatgauge.llm.columns import is_held_out
from chatgauge.llm.decontaminate import find_contamination
from chatgauge.llm.frames import read_corpus_table
from chatgauge.llm.language_id import identify_languages, train_language_model
from chatgauge.llm.main_text import extract_main_text
from chatgauge.llm.packing import pack_documents
from chatgauge.llm.quality import evaluate_quality, train_line_model
from chatgauge.llm.randomness import build_training_samples, train_randomness_model
from chatgauge.llm.secret_scan import KNOWN_PATTERNS, RANDOM_TOKEN_PATTERN, scan_secrets
from chatgauge.llm.simhash import find_near_duplicates
from chatgauge.llm.suffix_tree import score_documents, train_suffix_tree
from chatgauge.llm.tokenizer import BytePairTokenizer

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, split into parts with loss mask spans."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat_format.format_parts(chat_format.turns_to_events(turns))


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document chunk's placement in training sequences of 512 to 8,192 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, BytePairTokenizer(vocabulary))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as `kind:start:end`, with counts and a known-pattern digest."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    docs = read_corpus_table(spark, data_dir, "documents")
    known_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != RANDOM_TOKEN_PATTERN.kind
    )
    return scan_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    ).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(format_spans(known_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_TOKEN_PATTERN.kind),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share and `kept` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs.select("doc_id", "text"), model).drop(
        "text", "boilerplate_lines"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, holding out a third of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=3)
    return identify_languages(docs, train_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("bigint").alias("n_spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items matched."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate group.

    Documents are linked if their fingerprints are within a Hamming distance of 2.
    """
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability, holding out a fifth of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=5)
    tree = train_suffix_tree(docs.where(~held_out))
    return score_documents(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl's allow/block rules to each page's URL. Unmatched URLs are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    result_df = url_filter.apply_url_rules(
        pages, spark.createDataFrame(URL_RULES, url_filter.RULES)
    )
    return result_df.select("page_id", "host", "path", "rule", "verdict")
