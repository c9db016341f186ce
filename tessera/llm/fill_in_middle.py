"""Fill-in-the-middle training texts: cut each text into prefix, middle and suffix, and move the middle to the end.

Cuts fall between units, lines or characters. Many texts are handled at once: their joined UTF-8 bytes are
read as 64-bit words, arithmetic on whole words marks the bytes of interest, and counts of marks per word
lead to the word that holds the wanted one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import blocks, bound_batches

SENTINELS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle

_HIGH, _LOW = np.uint64(0x8080808080808080), np.uint64(0x7F7F7F7F7F7F7F7F)
_NEWLINES = np.uint64(0x0A0A0A0A0A0A0A0A)
_ONE = np.uint64(1)


def line_ends(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    rest = words ^ _NEWLINES
    return ~(((rest & _LOW) + _LOW) | rest | _LOW)


def character_starts(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that starts a UTF-8 character."""
    return (~words | words << _ONE) & _HIGH


class Marks:
    """Marked bytes of a run of 64-bit words, found by place or by number."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((_ONE << (byte << np.uint64(3))) - _ONE))

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """Place of each marked byte that has so many marked ones before it."""
        word = np.searchsorted(self.before, numbers, "right") - 1
        left, marks = numbers - self.before[word], self.marks[word]
        for skipped in range(7):
            marks = np.where(left > skipped, marks & (marks - _ONE), marks)
        return (word << 3) + (np.bitwise_count((marks & -marks) - _ONE) >> 3)


def cut_texts(texts: list[bytes], first: np.ndarray, second: np.ndarray, unit: str = "line") -> tuple[np.ndarray, ...]:
    """Units of each text, and the bytes and characters before its two cuts.

    The cuts follow the smaller and the larger of ``first`` and ``second`` modulo the number of units plus one.
    A last line without a line feed is a unit too.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    total = int(sizes.sum())
    words = np.frombuffer(b"".join(texts) + bytes(8 - total % 8), "<u8")
    characters = Marks(character_starts(words))
    marks = characters if unit == "character" else Marks(line_ends(words))
    before = marks.rank(starts)
    n = marks.rank(ends) - before
    if unit == "line":
        filled = sizes > 0
        n[filled] += words.view(np.uint8)[ends[filled] - 1] != 0x0A
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    places = []
    for cut in cuts:
        place = np.where(cut == 0, starts, ends)
        inner = (cut > 0) & (cut < n)
        if unit == "character":
            place[inner] = marks.select((before + cut)[inner])
        else:
            place[inner] = marks.select((before + cut - 1)[inner]) + 1
        places.append(place)
    return n, *(place - starts for place in places), *(characters.rank(place) - characters.rank(starts) for place in places)


def fill_in_middle(spark: SparkSession, key: Column, text: Column, unit: str = "line", seed: int = 7,
                   rate: int = 100, suffix_first: int = 50) -> Column:
    """Struct of ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    Of 100 texts ``rate`` are rearranged, and of 100 of these ``suffix_first`` begin with the suffix (form
    ``spm``), the others with the prefix (``psm``). The rest, empty texts and texts that hold a sentinel stay as
    they are (``plain``, without character counts). All choices hang on the seed and the row's key alone, so
    rows with equal keys are cut alike. A null text is empty, a null key counts as an empty one.
    """
    bound_batches(spark)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf("struct<n:long,prefix:binary,middle:binary,suffix:binary,prefix_chars:long,middle_chars:long>")
    def parts(column: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        first, second, done, out = first.to_numpy(), second.to_numpy(), 0, []
        for texts in blocks(column):
            here = slice(done, done + len(texts))
            done += len(texts)
            n, a, b, chars_a, chars_b = cut_texts(texts, first[here], second[here], unit)
            cuts = list(zip(texts, a.tolist(), b.tolist(), strict=True))
            pieces = [[t[:i] for t, i, _ in cuts], [t[i:j] for t, i, j in cuts], [t[j:] for t, _, j in cuts]]
            out.append(pa.StructArray.from_arrays(
                [pa.array(n), *(pa.array(p, pa.binary()) for p in pieces), pa.array(chars_a), pa.array(chars_b - chars_a)],
                ["n", "prefix", "middle", "suffix", "prefix_chars", "middle_chars"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([
            ("n", pa.int64()), ("prefix", pa.binary()), ("middle", pa.binary()), ("suffix", pa.binary()),
            ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]))

    whole = F.coalesce(text, F.lit(""))
    plain = (whole == "") | (drawn[2] % 100 >= rate)
    for sentinel in SENTINELS:
        plain = plain | whole.contains(sentinel)
    form = F.when(plain, "plain").when(drawn[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = F.struct(parts.asNondeterministic()(whole.cast("binary"), drawn[0], drawn[1]).alias("of"), form.alias("form"))

    def arranged(x: Column) -> Column:
        prefix, middle, suffix = (x["of"][name].cast("string") for name in ("prefix", "middle", "suffix"))
        before_prefix, before_suffix, before_middle = map(F.lit, SENTINELS)
        output = (F.when(x["form"] == "psm", F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle))
                  .when(x["form"] == "spm", F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle))
                  .otherwise(F.concat(prefix, middle, suffix)))
        chars = [F.when(x["form"] != "plain", x["of"][name]).alias(name) for name in ("prefix_chars", "middle_chars")]
        return F.struct(x["of"]["n"].alias("n"), x["form"].alias("form"), *chars, output.alias("output"))

    return F.transform(F.array(cut), arranged)[0]


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(map(re.escape, SENTINELS)), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
