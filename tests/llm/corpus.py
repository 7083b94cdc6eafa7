"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ba be da di fo ga ka ki la lo ma mi na no pa po ra ri sa so ta ti va zu".split()
)
# Column names that operators add or use internally, for testing name collisions.
_CLASHING_COLUMNS = (
    "key KEY_ finding verdict result row rows kept score spans secrets n_words words position "
    "shingle fingerprint first count copies shard part kind seq host path rule sample draw a.b"
).split()


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = (name for name in _CLASHING_COLUMNS if name not in rows.columns)
    return rows.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate deterministic text from random pseudo-words, with up to three sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Two WORDS"),
    (6, "\ufeffÉCOLE école İstanbul ΟΔΟΣ \U0001f600 a\u00a0b\u2003c\x85d\x1ce\x00f"),
    (7, "same line\n\nsame line\r\n \nsame line\n \n"),
    (8, "ha " * 500),
    (9, generate_prose(1, 60_000)),
    (10, generate_prose(2)),
    (10, generate_prose(2)),
    (10, generate_prose(3)),
    (None, generate_prose(4)),
    (None, None),
    (-(2**63), generate_prose(5)),
]
