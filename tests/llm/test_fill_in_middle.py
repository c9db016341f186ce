"""Fill-in-the-middle texts against a plain version written with regular expressions, on small made-up texts."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import cut_texts, fill_in_middle, restore

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "è\n\U0001f600 café\n你好\n\nend", "has <S> inside\nand more",
         "ends with <\nP> broken sentinel\n<", "long line " * 20_000 + "\n" + "x\n" * 5_000]
UNITS = {"line": re.compile(r"[^\n]*\n|[^\n]+"), "character": re.compile(r"(?s).")}


def plainly(key, text, unit="line", rate=100, suffix_first=50):
    text = text or ""
    units = UNITS[unit].findall(text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= rate:
        return n, "plain", None, None, text
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "character"])
def test_every_text_is_cut_as_told_and_restored(spark, unit):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(None, "a\nb\nc"), (5, "a\nb"), (5, "a\nb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("form", F.lit(1))
    for rate, suffix_first in ((100, 50), (40, 100)):
        cut = fill_in_middle(spark, F.col("doc_id"), F.col("text"), unit, rate=rate, suffix_first=suffix_first)
        done = docs.select("doc_id", "text", cut.alias("of")).select("*", restore(F.col("of.output"), F.col("of.form")).alias("again")).collect()
        assert len(done) == len(rows)
        for r in done:
            assert tuple(r.of) == plainly(r.doc_id, r.text, unit, rate, suffix_first)
            assert r.again == (r.text or "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fill_in_middle(spark, F.col("doc_id"), F.col("text"))).count() == 0


def test_cuts_at_every_word_boundary():
    texts = [b"\n" * k + b"ab" * (k % 5) for k in range(40)]
    for k in range(40):
        n, a, b, chars_a, chars_b = cut_texts(texts, np.full(40, k), np.zeros(40, int))
        for text, units, end in zip(texts, n, b):
            lines = text.splitlines(keepends=True)
            assert units == len(lines)
            assert end == sum(map(len, lines[: k % (units + 1)]))
        assert not a.any() and (chars_b == b).all()
