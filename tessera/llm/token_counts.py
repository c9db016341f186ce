"""Token counts of texts under a byte-level BPE vocabulary, without making token ids per text.

A text is cut into pre-tokens. Each distinct pre-token is run through the tokenizer once and its
number of pieces kept; a text's count is the sum, over its own pre-token frequencies, of frequency
times pieces. Frequencies and counts meet inside the task, so no text and no frequency is shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from operator import mul

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import Shared, blocks, bound_batches, read_file

#: How byte-level BPE vocabularies of this family cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pre-tokens a worker remembers before it starts afresh.
MAX_REMEMBERED = 400_000


class PieceCounter:
    """Counts tokens of texts; remembers the pieces of every distinct pre-token it has met."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        before = spec.get("pre_tokenizer") or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("the vocabulary must be byte-level BPE without a normalizer or added leading space")
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.split = regex.compile(SPLIT_PATTERN).findall
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces: dict[str, int] = {}

    def _frequencies(self, text: str) -> tuple[int, Counter]:
        """Special tokens of the text, which count one each, and its pre-token frequencies."""
        if self.special is None or not self.special.search(text):
            return 0, Counter(self.split(text))
        parts = self.special.split(text)
        return len(parts) - 1, sum((Counter(self.split(part)) for part in parts), Counter())

    def count(self, texts: list[bytes]) -> list[int]:
        found = [self._frequencies(text.decode("utf-8", "replace")) for text in texts]
        if len(self.pieces) > MAX_REMEMBERED:
            self.pieces.clear()
        pieces = self.pieces
        new = list({piece for _, counts in found for piece in counts if piece not in pieces})
        pieces.update(zip(new, map(len, self.tokenizer.encode_batch(new, add_special_tokens=False)), strict=True))
        return [extra + sum(map(mul, counts.values(), map(pieces.__getitem__, counts))) for extra, counts in found]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Return ``key, n_bytes, n_tokens`` for every row of ``docs``, in no given order.

    ``vocabulary`` is the path of a byte-level BPE file in the tokenizers library's JSON format. A null
    text counts as empty: 0 bytes, 0 tokens. Null and repeated keys are kept as they are, one result for
    each row. An empty table gives an empty result. Other columns are ignored, whatever their names.
    """
    bound_batches(docs.sparkSession)
    counter = Shared(docs.sparkSession, PieceCounter, read_file(vocabulary))

    @F.arrow_udf("long")
    def n_tokens(column: pa.Array) -> pa.Array:
        count = counter.get().count
        return pa.array([n for block in blocks(column) for n in count(block)], pa.int64())

    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.col(key), F.octet_length(raw).cast("long").alias("n_bytes"), n_tokens(raw).alias("n_tokens"))
