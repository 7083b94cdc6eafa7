"""Tokenize text with a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from chatgauge.llm.batches import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for the 50k vocabularies. Whitespace is matched in chunks of up to 65,536
# characters, because a million in a row would overflow the regex engine's stack.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"


class BytePairTokenizer:
    """Encodes text without special-token handling and appends `end_token` (highest rank plus one).

    `path` is a file of base64 tokens and their ranks, by default `DEFAULT_VOCABULARY` in
    `$TOKENIZER_DIR`. The vocabulary is read on the driver and serialized with the tasks.
    """

    def __init__(self, path: str | Path | None = None, pattern: str = _PATTERN) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_token = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(
            path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def _encoded(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.to_pylist():
            yield [*self.encoding.encode_ordinary(text), self.end_token]

    def encode(self, text: Column | str) -> Column:
        """Return the token IDs of each text."""
        return map_texts(
            text,
            lambda texts: pa.array(self._encoded(texts), pa.list_(pa.int32())),
            "ARRAY<INT>",
        )

    def count(self, text: Column | str) -> Column:
        """Return the token count of each text, including `end_token`."""
        return map_texts(
            text,
            lambda texts: pa.array(map(len, self._encoded(texts)), pa.int64()),
            "BIGINT",
        )
