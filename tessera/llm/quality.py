"""Quality rules: plain text counts, and how well a public vocabulary fits the text (tokenizer fertility).

Ordinary prose of a language falls apart into pieces of a usual length and variety. Link menus, symbols,
encoded data, broken encodings and endless repetition do not: their pieces hold few letters, fall back
to single bytes or carry little information. The band of each of these measures comes from all texts of the
same language, or of the same script where no language is known; a text outside one is rejected.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import window_hashes, word_hashes
from tessera.llm.texts import SPACE, Shared, blocks, bound_batches, read_file
from tessera.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REMEMBERED = 300_000


#: How far a text's letters per token may lie from the median of its language, as factors of it.
BAND = (0.83, 1.6)
#: The same for bits per token. They grow with the text, so the median is that of texts of its language and length.
ENTROPY_BAND = (0.92, 1.2)
#: Texts of one language and length that make a median. Where there are fewer, the nearest shorter texts give the
#: least entropy, and the nearest longer ones the most, so that no text is measured by itself.
MIN_CLASS = 20
#: How far a text's share of byte tokens may lie above the median of its language.
BYTE_MARGIN = 0.1
#: No prose, in any script, has a larger share of byte tokens or fewer bits per token, whatever is usual.
MAX_BYTE_SHARE = 0.95
MIN_ENTROPY = 3.0
#: First code point of each range of letters, and its script.
_RANGES = [(0, "latin"), (0x250, "other"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"),
           (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "cjk"), (0xA000, "other"),
           (0xAC00, "cjk"), (0xD7B0, "other"), (0x20000, "cjk"), (0x32000, "other")]


def script_of(text: str) -> str:
    """The script that most of the text's letters belong to; Latin if there is none."""
    if text.isascii():
        return "latin"
    letters = np.frombuffer("".join(filter(str.isalpha, text)).encode("utf-32-le", "replace"), np.uint32)
    found = np.bincount(np.searchsorted([start for start, _ in _RANGES], letters, "right") - 1, minlength=len(_RANGES))
    totals = dict.fromkeys((script for _, script in _RANGES), 0)
    for (_, script), n in zip(_RANGES, found.tolist(), strict=True):
        totals[script] += n
    return max(totals, key=totals.__getitem__)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside runs of `width` words that the text holds twice or more, the first time included."""
    runs = window_hashes(word_hashes(words), width)
    _, at, counts = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(counts[at] > 1)
    for k in range(width):
        covered[starts + k] = True
    return int(covered.sum())


class Fertility:
    """Measures texts by the pieces of a SentencePiece vocabulary; splits each distinct word once."""

    def __init__(self, vocabulary: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=vocabulary)
        size = self.model.GetPieceSize()
        self.is_byte = np.array([self.model.IsByte(i) for i in range(size)])
        self.letters = np.array([0 if self.is_byte[i] else sum(map(str.isalpha, self.model.IdToPiece(i))) for i in range(size)])
        self.pieces: dict[bytes, list[int]] = {}

    def measure(self, words: list[bytes]) -> tuple[float, float, float]:
        """Letters per token, share of byte tokens, entropy of the tokens in bits."""
        if not words:
            return 0.0, 0.0, 0.0
        if len(self.pieces) > MAX_REMEMBERED:
            self.pieces.clear()
        if new := list(set(words).difference(self.pieces)):
            self.pieces.update(zip(new, self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1), strict=True))
        ids = np.fromiter(chain.from_iterable(map(self.pieces.__getitem__, words)), np.int32)
        if len(ids) == 0:
            return 0.0, 0.0, 0.0
        kinds, counts = np.unique(ids, return_counts=True)
        share = counts / len(ids)
        return float((share * self.letters[kinds]).sum()), float(share[self.is_byte[kinds]].sum()), float(-(share * np.log2(share)).sum())


def text_quality(
    docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", language: str | None = "lang"
) -> DataFrame:
    """Return counts, fertility measures and a verdict for every row of ``docs``.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback. Columns: ``key``; ``n_words``;
    ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in three-word runs found again in the text; ``script``;
    ``letters_per_token``, ``byte_share``, ``entropy``; ``base_failed``, fewer than 50 words or over half of
    them repeated; ``usual`` and ``usual_byte_share``, the medians of the language; ``usual_entropy``, that of
    its texts between the same powers of two in words, or of the nearest shorter ones that are enough for a median,
    null if there are none or ``base_failed``; ``kept``, neither failed nor outside the bands. A null
    text has no words.
    Null and repeated keys keep one result for each row; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    fertility = Shared(docs.sparkSession, Fertility, read_file(vocabulary))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "script", "letters_per_token", "byte_share", "entropy"]
    types = [pa.int64()] * 5 + [pa.string()] + [pa.float64()] * 3

    @F.arrow_udf("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
                 "script:string,letters_per_token:double,byte_share:double,entropy:double>")  # fmt: skip
    def measures(column: pa.Array) -> pa.Array:
        measure, rows = fertility.get().measure, []
        for t in chain.from_iterable(blocks(column)):
            words = t.split()
            n_chars = len(t.translate(None, SPACE).decode("utf-8", "replace"))
            lines = [line for line in t.split(b"\n") if line.strip(SPACE)]
            counts = len(words), n_chars, len(t) - len(t.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
            rows.append((*counts, script_of(t.decode("utf-8", "replace")), *measure(words)))
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, types, strict=True)], names)

    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    group = F.lit(None).cast("string") if language is None else F.col(language)
    found = docs.select(F.col(key), group.alias("language"), measures.asNondeterministic()(raw).alias("m"))
    found = cut_lineage(found.select(key, "language", "m.*").withColumn("language", F.coalesce("language", "script")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    sound = found.where(~F.col("base_failed"))
    median = lambda measure: F.percentile_approx(measure, 0.5, 10_000)
    length = F.floor(F.log2("n_words")).cast("int")
    by_length = sound.groupBy("language", length.alias("length")).agg(
        median("entropy").alias("entropy"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_CLASS)
    by_length = by_length.groupBy("language").agg(F.collect_list(F.struct("length", "entropy")).alias("entropies"))
    usual = sound.groupBy("language").agg(median("letters_per_token").alias("usual"), median("byte_share").alias("usual_byte_share"))
    # Written down, so that the join can split a language that most texts share.
    usual = cut_lineage(usual.join(by_length, "language", "left").withColumnRenamed("language", "of"))
    joined = found.join(usual, F.col("language") == F.col("of"), "left")
    shorter = F.array_max(F.filter("entropies", lambda e: e["length"] <= length))["entropy"]
    longer = F.array_min(F.filter("entropies", lambda e: e["length"] >= length))["entropy"]
    joined = joined.withColumns({"usual_entropy": F.when(~F.col("base_failed"), shorter), "longer_entropy": F.when(~F.col("base_failed"), longer)})
    fits = F.col("letters_per_token").between(BAND[0] * F.col("usual"), BAND[1] * F.col("usual"))
    fits &= F.coalesce(F.col("entropy") >= ENTROPY_BAND[0] * F.col("usual_entropy"), F.lit(True))
    fits &= F.coalesce(F.col("entropy") <= ENTROPY_BAND[1] * F.col("longer_entropy"), F.lit(True))
    fits &= F.col("byte_share") <= F.col("usual_byte_share") + BYTE_MARGIN
    fits &= (F.col("byte_share") <= MAX_BYTE_SHARE) & (F.col("entropy") >= MIN_ENTROPY)
    joined = joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
    return joined.drop("of", "entropies", "longer_entropy")
