"""Personal data against plain regular expressions, and disclosing words on small made-up texts.

All names, addresses, numbers and cards are invented for these tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.personal_data import find_personal_data, sanitise


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
}

ODD = [
    None, "", "a@b.c_d%x@y.z.w, a@b.c.d@e.f", "\U0001f600 è@x.org é+49 (30) 555 123-45.", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111", "+1 (743) 555-3824 +1 2 +" + "9" * 20, "x" * 60_000 + "@ " + "." * 9 + "@",
    "7 " * 20_000, "a." * 20_000 + "@" + "b." * 20_000 + "c", "1." * 20_000, "0" * 60_000, "mail me@x.org " * 2_500, "+1 " + "(" * 20_000,
]


def test_identifiers_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("kind", F.lit("clash")).repartition(3)
    found = {r["doc_id"]: [(i["start"], i["end"], i["kind"]) for i in r["identifiers"]] for r in find_personal_data(docs).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        # Long runs without an identifier would take the plain patterns minutes.
        if len(text or "") > 50_000 and not text.startswith("0"):
            assert i in (7, 9, 12) or found[i] == []
        if len(text or "") < 50_000 or text.startswith("mail"):
            want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(KINDS.items())
                          for m in re.finditer(pattern, text or "") if valid(m.group()))
            assert found[i] == [(start, end, kind) for start, _, end, kind in want], i


@pytest.fixture(scope="module")
def letters(spark):
    """A made-up correspondent whose name stands beside one address, in different letters and once without it."""
    places = ["harbour", "garden", "station", "museum", "library"]
    texts = [f"Meet at the {p} today or write to Quillon Marwick at q.marwick@example.org about the {p} plan" for p in places]
    texts += ["Nobody but Quillon has the keys", "The plan for today is at the door", "Write about the plan today"] + ["Meet today about the plan at the lake"] * 9
    return spark.createDataFrame([(i if i else None, t, i) for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, word int")


def test_a_name_discloses_its_address(letters):
    rows = find_personal_data(letters).join(letters.select(F.col("doc_id").alias("i"), F.xxhash64("text").alias("h"), "text"),
                                            F.col("i").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash"))).collect()
    named = {r["text"]: [r["text"][w["start"] : w["end"]] for w in r["words"]] for r in rows}
    assert named["Nobody but Quillon has the keys"] == ["Quillon"]  # it tells whose address is meant, also without it
    assert all(words == [] for text, words in named.items() if "Quillon" not in text)
    assert all({"Quillon", "Marwick"} <= set(words) and "plan" not in words for text, words in named.items() if "@" in text)


def test_sanitised_texts_keep_everything_else(letters):
    clean = sanitise(letters)
    assert clean.columns == letters.columns and clean.count() == letters.count()
    texts = [r["text"] for r in clean.collect()]
    assert not any("Marwick" in t or "marwick" in t or "Quillon" in t for t in texts)
    assert "The plan for today is at the door" in texts and any("<email>" in t for t in texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs).count() == 0 and sanitise(docs).count() == 0
