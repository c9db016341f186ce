"""Removal of passages that repeat across documents, by suffix trees dealt out by prefix.

Where a text holds a passage of 50 words that another text holds too, both have equal suffixes to that
depth. Suffixes are dealt to groups by a prefix: the eight consecutive words of least hash within their
first 50. Neighbouring suffixes mostly share it and go together as one stretch of text. Two Bloom filters keep
back all stretches whose prefix occurs in one text only. Of equal stretches, found by their digests, all but
that of the least key are repeats as a whole, so copies send no text. Groups where different stretches
meet get their words. Each group's suffix tree is built by itself, as
sorted suffixes; its nodes at a depth of 50 words or more are the repeats. Groups too large for this are
split by longer prefixes, at the limit the 50 words themselves, where a group is one node and only its
least key is asked for, which Spark finds without gathering the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tessera.llm.hashing import window_hashes, word_hashes
from tessera.llm.seen_twice import seen_twice
from tessera.llm.texts import bound_batches, groups, write_down
from tessera.session import cut_lineage

PREFIX = 8
#: Stretches in a group beyond which its prefixes are made longer: a tree of so many takes some 100 MB.
MAX_GROUP = 8192


def stretches(words: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with a common prefix: its hash, the first suffix and the one after the last."""
    n = len(words) - depth + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int)
    runs = window_hashes(word_hashes(words), min(PREFIX, depth))
    width = len(runs) - n + 1
    at = np.empty(n, int)
    for start in range(0, n, 1 << 16):
        part = np.lib.stride_tricks.sliding_window_view(runs[start : start + (1 << 16) + width - 1], width)[: n - start]
        at[start : start + len(part)] = part.argmin(axis=1) + np.arange(start, start + len(part))
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return runs[at[starts]], starts, np.append(starts[1:], n)


def digest(passage: bytes) -> int:
    """A signed 64-bit number for a stretch of text."""
    return xxh3_64_intdigest(passage) - (1 << 63)


def passages_of(text: bytes, depth: int) -> list[bytes]:
    """The first `depth` words of every suffix that has as many, in a text of words joined by spaces."""
    starts = [0, *accumulate(len(word) + 1 for word in text.split(b" "))]
    return [text[a : b - 1] for a, b in zip(starts, starts[depth:])]


def repeats_in_tree(texts: list[bytes], ids: list[int], depth: int) -> list[tuple[int, int]]:
    """Suffixes, as text and word number, whose first `depth` words also start a suffix with a lesser id."""
    suffixes = sorted((p, ids[row], row, i) for row, t in enumerate(texts) for i, p in enumerate(passages_of(t, depth)))
    found = []
    for _, node in groupby(suffixes, itemgetter(0)):
        _, least, *_ = first = next(node)
        found += [(row, i) for _, own, row, i in node if own > least]
    return found


def drop_repeated_passages(docs: DataFrame, depth: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Return ``key, kept_text, n_words, n_removed`` for every row of ``docs``.

    Words are separated by ASCII white space. Every word is removed that lies in a run of ``depth`` words
    which also occurs in a row with a lesser integer key, whatever is removed there; the others are joined by
    one space. A null text has no words. A row with a null key stays whole and counts for no other. Rows with
    equal keys do not count for each other, and lose the same places. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    keyed = rows.where("id IS NOT NULL")
    repeats = seen_twice(keyed.select("text"), lambda t: np.unique(stretches(t.split(), depth)[0]))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_repeat = repeats.get().may_repeat
        for batch in batches:
            out = []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = t.as_py().split()
                prefixes, starts, ends = stretches(words, depth)
                chosen = may_repeat(prefixes)
                for prefix, a, b in zip(prefixes[chosen].view(np.int64).tolist(), starts[chosen].tolist(), ends[chosen].tolist(), strict=True):
                    out.append((prefix, digest(b" ".join(words[a : b + depth - 1])), i, a, b - a))
            columns = zip(*out, strict=True) if out else [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["prefix", "digest", "id", "start", "n"])

    found = write_down(keyed.mapInArrow(suspects, "prefix long, digest long, id long, start long, n long"))
    firsts = found.groupBy(F.col("prefix").alias("of"), F.col("digest").alias("as")).agg(F.min("id").alias("least"))
    found = write_down(found.join(cut_lineage(firsts), (F.col("prefix") == F.col("of")) & (F.col("digest") == F.col("as"))).drop("of", "as"))
    copies = found.where("id > least").select("id", "start", "n")

    # A group whose stretches all come from one text has nothing else to find.
    found = found.where("id = least").drop("least")
    sizes = found.groupBy(F.col("prefix").alias("of")).agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("a"), F.max("id").alias("b"))
    sizes = cut_lineage(sizes.where("a < b").select("of", (F.col("size") > MAX_GROUP).alias("large")))
    found = found.join(sizes, F.col("prefix") == F.col("of"))
    wanted = found.groupBy(F.col("id").alias("in_id")).agg(F.collect_list(F.struct("prefix", "digest", "start", "n", "large")).alias("wanted"))

    def with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, t, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                words = t.as_py().split()
                for s in wanted.as_py():
                    passage = b" ".join(words[s["start"] : s["start"] + s["n"] + depth - 1])
                    if digest(passage) == s["digest"]:  # not so in another text with the same key
                        out.append((s["prefix"], i, s["start"], passage, s["large"]))
            columns = zip(*out, strict=True) if out else [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, types, strict=True)], ["prefix", "id", "start", "words", "large"])

    texts = keyed.join(wanted.hint("shuffle_hash"), F.col("id") == F.col("in_id")).select("id", "text", "wanted")
    found = write_down(texts.mapInArrow(with_words, "prefix long, id long, start long, words binary, large boolean"))

    def in_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 1):
            ids = group.column("id").to_pylist()
            if min(ids) < max(ids):
                starts = group.column("start").to_pylist()
                gone = np.array(sorted(repeats_in_tree(group.column("words").to_pylist(), ids, depth)))
                if len(gone):
                    first = np.flatnonzero(np.append(True, (np.diff(gone, axis=0) != (0, 1)).any(axis=1)))  # suffixes in a row make one span
                    row, i = gone[first].T
                    spans = [np.array(ids)[row], np.array(starts)[row] + i, np.diff(np.append(first, len(gone)))]
                    yield pa.record_batch(list(map(pa.array, spans)), ["id", "start", "n"])

    def as_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for i, start, t in zip(ids, starts, batch.column(3), strict=True):
                nodes = np.frombuffer(b"".join(map(xxh3_128_digest, passages_of(t.as_py(), depth))), np.int64).reshape(-1, 2)
                at = np.arange(start, start + len(nodes))
                yield pa.record_batch([pa.array(nodes[:, 0]), pa.array(nodes[:, 1]), pa.array(np.full(len(nodes), i)), pa.array(at)], ["node", "check", "id", "start"])

    usual = found.where("NOT large").drop("large")
    in_usual = usual.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(in_trees, "id long, start long, n long")
    nodes = found.where("large").drop("large").mapInArrow(as_nodes, "node long, check long, id long, start long")
    least = cut_lineage(nodes.groupBy("node", "check").agg(F.min("id").alias("least")))
    in_large = nodes.join(least, ["node", "check"]).where("id > least").select("id", "start", F.lit(1).cast("long").alias("n"))
    gone = copies.union(in_usual).union(in_large).groupBy(F.col("id").alias("gone_id")).agg(F.collect_set(F.struct("start", "n")).alias("gone"))

    @F.arrow_udf("struct<kept_text:string,n_words:bigint,n_removed:bigint>")
    def kept(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(texts, gone, strict=True):
            words = all_words = t.as_py().split()
            if spans.is_valid:
                starts, n = (spans.values.field(name).to_numpy() for name in ("start", "n"))
                starts, ends = np.minimum(starts, len(words)), np.minimum(starts + n - 1 + depth, len(words))
                size = len(words) + 1
                stay = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] == 0
                words = [words[i] for i in np.flatnonzero(stay).tolist()]
            out.append((b" ".join(words), len(all_words), len(all_words) - len(words)))
        columns = zip(*out, strict=True) if out else [()] * 3
        texts, n_words, n_removed = (pa.array(c, k) for c, k in zip(columns, [pa.binary(), pa.int64(), pa.int64()], strict=True))
        return pa.StructArray.from_arrays([texts.cast(pa.string()), n_words, n_removed], ["kept_text", "n_words", "n_removed"])

    joined = rows.join(gone.hint("shuffle_hash"), F.col("id") == F.col("gone_id"), "left")
    result = joined.select(F.col("id").alias(key), kept.asNondeterministic()("text", "gone").alias("result"))
    return result.select(key, "result.*")
