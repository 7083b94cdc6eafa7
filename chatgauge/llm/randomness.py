"""Distinguish random strings, such as API keys, from ordinary identifiers.

Each class has a character-level Markov model. A string's log-likelihood ratio under the two models
measures how much more likely it is to be a key than an identifier. All expressions run in the JVM.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatgauge.llm.columns import let
from chatgauge.llm.frames import bounded_sample

# State 0 represents both the start of a string and any character outside this alphabet.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(_ALPHABET) + 1
# Uniform smoothing weight, which limits the influence of a single rare transition.
_SMOOTHING = 0.05

# Words that are common in code identifiers, config keys and file names.
_CODE_WORDS = """
    abstract access account adapter address application array async authentication backup binary
    block buffer build cache callback channel check class client column command common component
    configuration connection context controller count create current data database debug default
    delete description development directory display document download element empty error event
    example exception execute export factory field file filter find first format function generic
    get global group handler header helper image implementation import index information initialize
    input instance interface internal invalid item java job json key language layout length library
    limit list listener load local lock manager map maximum message method model module name network
    next null number object offset open option output package parameter parse password path pointer
    process product project property provider public query queue read record remove request resource
    response result return schema search secret security select server service session set size
    source start status storage stream string support system table target template test text thread
    timeout token type unique update user utility validate value version view window with work write
""".split()
_PLAIN_WORD = r"(?<![\w+/-])[A-Za-z][a-z]+(?![\w+/-])"
_WORDS_PER_IDENTIFIER = 3


def _encode_transitions(text: Column) -> Column:
    """Encode each character's (previous state, current state) transition as one integer."""
    states = F.transform(
        F.split(text, ""), lambda char: F.instr(F.lit(_ALPHABET), char)
    )

    def encode_pairs(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    return let(states, encode_pairs)


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character transition, in nats."""

    step_ratios: tuple[float, ...]

    def log_ratio(self, text: Column) -> Column:
        """Return the text's log-likelihood ratio (random string vs. identifier), in nats."""
        ratios = F.from_json(F.lit(json.dumps(self.step_ratios)), "ARRAY<DOUBLE>")
        return F.aggregate(
            _encode_transitions(text), F.lit(0.0), lambda acc, x: acc + ratios[x]
        )


def _log_probabilities(counts: dict[int, int]) -> list[float]:
    outgoing_counts = Counter()
    for transition, count in counts.items():
        outgoing_counts[transition // _NUM_STATES] += count

    def smoothed_probability(transition: int) -> float:
        total = outgoing_counts[transition // _NUM_STATES]
        empirical_prob = counts.get(transition, 0) / total if total else 1 / _NUM_STATES
        return (1 - _SMOOTHING) * empirical_prob + _SMOOTHING / _NUM_STATES

    return [
        math.log(smoothed_probability(transition))
        for transition in range(_NUM_STATES**2)
    ]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a model by counting the character transitions in `sample` for each `is_random` label.

    Rows with a null label or a null or empty sample are ignored; if no rows remain, every ratio is
    zero. Only the two fixed-size count tables are collected to the driver.
    """
    labelled = samples.where(F.col("is_random").isNotNull() & (F.col("sample") != ""))
    transitions = labelled.select(
        "is_random", F.explode(_encode_transitions(F.col("sample"))).alias("step")
    )
    counts = {True: {}, False: {}}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    log_probs = zip(_log_probabilities(counts[True]), _log_probabilities(counts[False]))
    return RandomnessModel(
        tuple(round(random - identifier, 3) for random, identifier in log_probs)
    )


def _random_choice(choices: Column, selector: Column) -> Column:
    return let(
        choices,
        lambda values: F.get(values, F.pmod(selector, F.size(values)).cast("int")),
    )


def generate_random_keys(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate a `sample` column of 16- to 47-character strings in common key encodings."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 384)
    base64_digest = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64_digest, "+/", "")
    encodings = F.array(
        digest,
        F.upper(digest),
        base64_digest,
        F.translate(base64_digest, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    key = F.left(
        _random_choice(encodings, F.col("id")), (16 + F.col("id") % 32).cast("int")
    )
    return spark.range(count).select(key.alias("sample"))


def _build_identifier(words: Column, selector: Column) -> Column:
    """Join lowercase words using a common naming convention, sometimes adding a number."""
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    styles = F.array(
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        F.upper(F.array_join(words, "_")),
        pascal_case,
        F.concat(
            F.lower(F.left(pascal_case, F.lit(1))), F.substr(pascal_case, F.lit(2))
        ),
        F.concat_ws("_", words, F.pmod(F.xxhash64(selector), 1_000_000).cast("string")),
        F.concat_ws("-", F.pmod(F.xxhash64(selector), 10_000).cast("string"), words),
    )
    return _random_choice(styles, selector)


def generate_code_identifiers(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate a `sample` column of identifiers built from common programming words.

    A run of each character is included so that separators and masks such as `-----` and `xxxxx`
    are not classified as keys.
    """
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    selectors = [
        F.xxhash64("id", F.lit(seed), F.lit(i)) for i in range(_WORDS_PER_IDENTIFIER)
    ]
    words = F.array(*(_random_choice(vocabulary, selector) for selector in selectors))
    words_df = spark.range(count).select("id", words.alias("words"))
    char_runs = F.transform(
        F.split(F.lit(_ALPHABET), ""), lambda char: F.repeat(char, count // 20)
    )
    identifiers = words_df.select(
        _build_identifier(F.col("words"), F.col("id")).alias("sample")
    )
    return identifiers.union(
        spark.range(1, numPartitions=1).select(F.explode(char_runs))
    )


def generate_corpus_identifiers(
    docs: DataFrame, max_documents: int, per_document: int
) -> DataFrame:
    """Generate `sample` identifiers from the plain words of up to `max_documents` documents."""
    texts = bounded_sample(docs.select("text"), max_documents)
    vocabulary = F.regexp_extract_all("text", F.lit(_PLAIN_WORD), 0)
    selectors = [F.xxhash64("draw", F.lit(i)) for i in range(_WORDS_PER_IDENTIFIER)]
    words = F.array(
        *(F.lower(_random_choice(F.col("known"), selector)) for selector in selectors)
    )
    return (
        texts.select(vocabulary.alias("known"))
        .where(F.size("known") > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(per_document))))
        .select("draw", words.alias("words"))
        .select(
            _build_identifier(F.col("words"), F.xxhash64("draw", "words")).alias(
                "sample"
            )
        )
    )


def build_training_samples(
    docs: DataFrame, max_documents: int = 500, per_document: int = 20
) -> DataFrame:
    """Build synthetic training rows (`sample`, `is_random`) for a corpus with no labelled secrets.

    Generates up to `per_document` identifiers from each of at most `max_documents` documents, so
    that long words in the corpus's languages are not classified as random. Code identifiers and
    random keys are also added, `max_documents * per_document` of each.
    """
    spark = docs.sparkSession
    count = max_documents * per_document
    negatives = generate_corpus_identifiers(docs, max_documents, per_document)
    negatives = negatives.union(generate_code_identifiers(spark, count)).withColumn(
        "is_random", F.lit(False)
    )
    return negatives.union(
        generate_random_keys(spark, count).withColumn("is_random", F.lit(True))
    )
