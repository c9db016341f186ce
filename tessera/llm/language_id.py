"""Language identification by cross-parsing: the fewer phrases of a language's sample a text needs, the better.

A suffix automaton of sample text holds all its substrings. Reading a text through it, a phrase lasts as
long as it occurs in the sample; then the next begins. Text of the same language needs few, long phrases.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.samples import sampled_keys
from tessera.llm.texts import Shared, blocks, bound_batches

UNKNOWN = "und"
#: Bounds of the sample behind each language's automaton.
SAMPLE_DOCS = 64
SAMPLE_CHARS = 20_000
#: Texts are read side by side in segments of this many letters.
SEGMENT = 256
_SPACE, _OTHER, _END = 0, 1, 2  # codes of any non-letter, of letters no sample has, and of what follows a text


def normalised(text: str) -> str:
    """Lower-case letters, with one space for each run of anything else."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts the substrings of a sequence; state 0 is its start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


class Transitions:
    """Transitions of an automaton in one array, whatever the size of the alphabet.

    Those of a state lie at `base[state] + code`. States share the array: each gets a base that puts its own
    transitions on free slots, and `owner` tells whose a slot is. States of many transitions are placed first.
    """

    def __init__(self, moves: list[dict[int, int]], width: int):
        counts = np.array(list(map(len, moves)))
        state = np.repeat(np.arange(len(moves), dtype=np.int32), counts)
        code, target = (np.fromiter(chain.from_iterable(part), np.int32, len(state)) for part in (moves, map(dict.values, moves)))
        self.start = np.zeros(width, np.int32)
        self.start[list(moves[0])] = list(moves[0].values())
        room = 2 * len(state) + 1
        self.base = np.zeros(len(moves), np.int32)
        self.owner, self.next = np.full(room + width, -1, np.int32), np.zeros(room + width, np.int32)
        rng = np.random.default_rng(1)
        for least, most in ((256, width), (64, 255), (16, 63), (4, 15), (1, 3)):
            left = np.flatnonzero((counts[state] >= least) & (counts[state] <= most))
            tries = 0
            while len(left):
                tries += 1
                if tries % 64 == 0:  # too full for such states
                    self.owner, self.next = (np.append(a, np.full(room, v, np.int32)) for a, v in ((self.owner, -1), (self.next, 0)))
                    room *= 2
                own = state[left]
                self.base[own] = rng.integers(0, room, len(moves), np.int32)[own]
                slots = self.base[own] + code[left]
                claims = np.full(len(self.owner), -1, np.int32)
                claims[slots] = own
                lost = np.zeros(len(moves), bool)
                lost[own[(claims[slots] != own) | (self.owner[slots] >= 0)]] = True
                placed = ~lost[own]
                self.owner[slots[placed]], self.next[slots[placed]] = own[placed], target[left[placed]]
                left = left[~placed]


class CrossParser:
    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.bits = np.log2([max(2, len(samples[name])) for name in self.languages])  # of a place in each sample
        letters = sorted(set("".join(samples.values())) - {" "})
        self.codes = np.full(0x110000, _SPACE, np.int32)
        self.codes[[i for i in range(0x110000) if chr(i).isalpha()]] = _OTHER
        self.codes[[ord(c) for c in letters]] = range(3, len(letters) + 3)
        self.tables = [Transitions(suffix_automaton(self._encode(samples[name]).tolist()), len(letters) + 3) for name in self.languages]

    def _encode(self, text: str) -> np.ndarray:
        codes = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        gap = codes == _SPACE
        return codes[~(gap & np.concatenate(([True], gap[:-1])))]

    def phrases(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and the phrases it needs in each language."""
        codes = [self._encode(t.decode("utf-8", "replace").lower()) for t in texts]
        letters = np.array([np.count_nonzero(c) for c in codes])
        rows = np.array([max(1, -(-len(c) // SEGMENT)) for c in codes])
        padded = np.full(rows.sum() * SEGMENT, _END, np.int32)
        starts = np.concatenate(([0], np.cumsum(rows)[:-1]))
        for start, c in zip((starts * SEGMENT).tolist(), codes, strict=True):
            padded[start : start + len(c)] = c
        columns = np.ascontiguousarray(padded.reshape(-1, SEGMENT).T)
        # No sample holds what follows a text, so each such place ends a phrase that does not count.
        first = 1 - np.count_nonzero(columns == _END, axis=0)
        counts = []
        for table in self.tables:
            state, ended = np.zeros(columns.shape[1], np.int32), first.copy()
            for column in columns:
                slots = table.base[state] + column
                missing = np.flatnonzero(table.owner[slots] != state)
                state = table.next[slots]
                state[missing] = table.start[column[missing]]
                ended[missing] += 1
            counts.append(np.add.reduceat(ended, starts))
        return letters, np.array(counts)

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Language of fewest bits in phrases (the first by name in a tie), and its weight against the others."""
        letters, counts = self.phrases(texts)
        counts = counts * self.bits[:, None]
        best = counts.argmin(axis=0)
        weights = 1 / np.exp2(counts.min(axis=0) - counts).sum(axis=0)
        return [(self.languages[b], w) if n else (UNKNOWN, 0.0) for n, b, w in zip(letters, best, weights.tolist(), strict=True)]


def equal_shares(texts: list[str], size: int) -> str:
    """The starts of all texts, joined to `size` characters or fewer. Each has the same share, or all of a shorter text."""
    left, shares = size, {}
    for place, at in enumerate(sorted(range(len(texts)), key=lambda i: len(texts[i]))):
        shares[at] = min(len(texts[at]), left // (len(texts) - place))
        left -= shares[at]
    return " ".join(texts[at][: shares[at]] for at in range(len(texts)))[:size]


class LanguageId:
    """Learns from labelled texts and names the language of any text.

    Rows with a null text, label or key teach nothing. The sample takes up to 64 documents of each label, those
    whose key has the lowest hash, and 20,000 characters of them, in equal shares. Without a labelled row every
    text is `und`. Repeated rows count as often as they occur. Other columns, whatever their names, are ignored.
    """

    def __init__(self, labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id"):
        bound_batches(labelled.sparkSession)
        usable = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
            F.col(label).alias("label"), F.col(key).alias("key"), F.col(text).alias("text"))
        keys = sampled_keys(usable, SAMPLE_DOCS, "key", "label")
        # Texts are cut where they lie. Each may fill in for others that are short.
        cut = F.substring("text", F.lit(1), F.ceil(4 * SAMPLE_CHARS / F.col("n")).cast("int")).alias("text")
        rows = usable.join(F.broadcast(keys), F.col("key") == F.col("sampled")).select("label", "key", cut)
        texts: dict[str, list[str]] = {}
        for name, _, sample in sorted(rows.collect()):
            texts.setdefault(name, []).append(normalised(sample))
        samples = {name: sample for name, own in texts.items() if (sample := equal_shares(own, SAMPLE_CHARS)).strip()}
        self.languages = sorted(samples)
        self._parser = Shared(labelled.sparkSession, CrossParser, samples)

    def identify(self, text: Column) -> Column:
        """Struct of `lang_pred` and `score` (0 to 1); a text that is null or without a letter is `und`, 0."""
        parser = self._parser

        @F.arrow_udf("struct<lang_pred:string,score:double>")
        def identified(column: pa.Array) -> pa.Array:
            model = parser.get()
            named = list(chain.from_iterable(map(model.identify, blocks(column)))) if model.languages else [(UNKNOWN, 0.0)] * len(column)
            columns = [pa.array([n for n, _ in named], pa.string()), pa.array([s for _, s in named], pa.float64())]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return identified.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))
