"""Personal data in texts: identifiers by their form, and the words that give an identifier away.

Removing an address or a phone number is not enough where words around it name its owner. How much a word
tells is measured on the corpus itself. A word's occurrences near an identifier, as a share of all its
occurrences, are the chance that its reader guesses the identifier; the fewer bits of doubt that leaves, the
more the word discloses. Words beyond one threshold are generalised, beyond a stricter one removed.

Everything is a Spark expression, aggregation or join. Texts are read where they lie and never shuffled; what
moves are identifiers, the few words around them, and occurrences of words that were seen near one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import write_down

# Each pattern starts where a run of its characters starts and gives nothing back, so that it neither reads a
# long run again from each of its characters nor needs stack for it.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A free-standing word of three letters or more, not a part of an address or code.
WORD_START, WORD_END = r"(?<![\p{L}\p{M}\p{N}@._%+-])", r"(?![\p{L}\p{M}\p{N}@_%+-]|\.[\p{L}\p{N}])"
WORD = rf"{WORD_START}\p{{L}}{{3,}}+{WORD_END}"

#: Words on either side of an identifier that count as near it, and the characters they are looked for in.
NEAR_WORDS, NEAR_CHARS = 8, 120
#: Different surroundings in which a word must accompany an identifier before it can disclose it.
MIN_SURROUNDINGS = 3
#: Bits of doubt about the identifier that a word may leave: at most so many, and it is generalised or removed.
GENERALISE_BITS, REMOVE_BITS = 1.0, 0.2

_BLOCK = 1000
_FILTER_LONGS = 1 << 18  # 16.8 million bits, 2 MB


def _once(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, first: Column) -> Column:
    """The sum before each value of an array of whole numbers."""
    start = F.struct(first.cast("int").alias("sum"), F.array().cast("array<int>").alias("before"))
    step = lambda s, v: F.struct((s["sum"] + v).alias("sum"), F.array_append(s["before"], s["sum"]).alias("before"))
    return F.aggregate(values, start, step)["before"]


def _offsets(widths: Column) -> Column:
    """Like `_running` from 0, in blocks, since appending to one long array takes time by its square."""
    n_blocks = F.floor(F.size(widths) / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), n_blocks), lambda b: F.slice(widths, b * _BLOCK + 1, F.lit(_BLOCK)))
    total = lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
    return _once(blocks, lambda all_: F.flatten(F.zip_with(all_, _running(F.transform(all_, total), F.lit(0)), _running)))


def find_all(text: Column, pattern: Column) -> Column:
    """Matches of a pattern from left to right: start, end, value, and the text up to the matches beside it.

    Places are in code points, the end exclusive. The pattern may not match an empty text.
    """
    parts = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps"))

    def place(x: Column) -> Column:
        hits, gaps = x["hits"], x["gaps"]
        widths = F.transform(hits, lambda hit, i: F.length(gaps[i]) + F.length(hit))
        return F.zip_with(F.transform(hits, lambda hit, i: F.struct(hit.alias("value"), gaps[i].alias("left"), gaps[i + 1].alias("right"))),
                          _offsets(widths), lambda m, at: F.struct(
            (at + F.length(m["left"])).alias("start"), (at + F.length(m["left"]) + F.length(m["value"])).alias("end"),
            m["value"].alias("value"), m["left"].alias("left"), m["right"].alias("right")))

    return _once(parts, place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weigh(i: Column) -> Column:
        doubled = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weigh(i)) % 10 == 0


def is_identifier(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern holds: parts of an IP address, length and check digit of a card."""
    if kind == "ip":
        return value.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})(?:\.0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})){3}$")
    if kind == "card":
        return _once(_digits(value), lambda d: F.when(F.length(d) <= 19, _passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _words_near(found: Column) -> Column:
    """The last words before a match and the first after it; a word cut by the edge does not count."""
    left = F.regexp_replace(F.right(found["left"], F.lit(NEAR_CHARS)), r"^\S+", F.when(F.length(found["left"]) <= NEAR_CHARS, "$0").otherwise(""))
    right = F.regexp_replace(F.left(found["right"], F.lit(NEAR_CHARS)), r"\S+$", F.when(F.length(found["right"]) <= NEAR_CHARS, "$0").otherwise(""))
    before, after = (F.regexp_extract_all(side, F.lit(WORD), F.lit(0)) for side in (left, right))
    last = _once(before, lambda words: F.slice(words, F.greatest(F.size(words) - NEAR_WORDS + 1, F.lit(1)), F.lit(NEAR_WORDS)))
    return F.concat(last, F.slice(after, 1, NEAR_WORDS))


def identifiers(text: Column) -> Column:
    """Email addresses, IP addresses, payment cards and phone numbers of a text, by start, then kind in this order.

    Each has its ``start``, ``end``, ``kind``, normalised ``value`` and the words ``near`` it. A null text has none.
    """
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "phone": text.contains("+")}
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,near:array<string>>>")
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = F.filter(find_all(text, F.lit(pattern)), lambda m: is_identifier(kind, m["value"]))
        value = (lambda v: _digits(v)) if kind in ("card", "phone") else F.lower
        rows = F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
            value(m["value"]).alias("value"), _words_near(m).alias("near")))
        kinds.append(F.coalesce(F.when(needs.get(kind, F.lit(True)), rows), none))
    return F.array_sort(F.concat(*kinds))


def _companions(found: DataFrame) -> DataFrame:
    """Words that accompany one identifier in several different surroundings, and how often they do: (word, n_near)."""
    near = found.select(F.explode("identifiers").alias("of")).select(
        "of.kind", "of.value", F.xxhash64("of.near").alias("surroundings"), F.explode("of.near").alias("word"))
    seen = near.groupBy("kind", "value", "word", "surroundings").agg(F.count(F.lit(1)).alias("n"))
    pairs = seen.groupBy("kind", "value", "word").agg(F.sum("n").alias("n_near"), F.count(F.lit(1)).alias("n_surroundings"))
    return pairs.where(F.col("n_surroundings") >= MIN_SURROUNDINGS).groupBy("word").agg(F.max("n_near").alias("n_near"))


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key``, a hash, is among the wanted ones, and a few others.

    A bit table of fixed size decides, so that a join with ``wanted`` need not move all other rows.
    """
    place, bit = F.pmod(key, F.lit(_FILTER_LONGS)).cast("int"), F.pmod(F.shiftright(key, 40), F.lit(64)).cast("int")
    one = wanted.select(place.alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    every = wanted.sparkSession.range(_FILTER_LONGS).select(F.col("id").cast("int").alias("place"), F.lit(0).cast("long").alias("bits"))
    table = one.unionByName(every).groupBy("place").agg(F.bit_or("bits").alias("bits"))
    longs = table.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "bits"))), lambda r: r["bits"])).scalar()
    return rows.where(F.getbit(longs[place], bit) == 1)


def _held(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Every occurrence of the given words, with their other columns: (doc_id, text_hash, word, ...)."""
    held = texts.select("doc_id", "text_hash", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    likely = _likely(held.withColumn("hash", F.xxhash64("word")), "hash", words.select(F.xxhash64("word").alias("hash")))
    return likely.drop("hash").join(words, "word")


def _disclosing(texts: DataFrame, companions: DataFrame) -> DataFrame:
    """Words that leave little doubt about an identifier, with each text that holds them: (doc_id, text_hash, word, bits).

    Most companions are common words. They are only counted, so texts are looked up for the few others.
    """
    doubt = _held(texts, companions).groupBy("word").agg(
        F.greatest(F.log2(F.count(F.lit(1)) / F.first("n_near")), F.lit(0.0)).alias("bits"))
    return _held(texts, write_down(doubt.where(F.col("bits") <= GENERALISE_BITS))).distinct()


def _places(texts: DataFrame, disclosing: DataFrame) -> DataFrame:
    """Where each text holds its disclosing words: (id, hash, words)."""
    by_text = write_down(disclosing.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits")))
    likely = _likely(texts, "text_hash", by_text.select(F.col("hash").alias("text_hash"))).dropDuplicates(["doc_id", "text_hash"])
    joined = likely.join(by_text, _same_text("doc_id", "text_hash"))
    pattern = F.concat(F.lit(f"{WORD_START}(?:"), F.array_join(F.map_keys("bits"), "|"), F.lit(f"){WORD_END}"))
    return joined.select("id", "hash", F.transform(find_all(F.col("text"), pattern), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("word"), F.col("bits")[m["value"]].alias("bits"))).alias("words"))


def _same_text(doc_id: str, text_hash: str | Column) -> Column:
    return F.col(doc_id).eqNullSafe(F.col("id")) & ((F.col(text_hash) if isinstance(text_hash, str) else text_hash) == F.col("hash"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Identifiers and disclosing words of each document: ``(doc_id, text_hash, identifiers, words)``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``identifiers`` is as `identifiers`
    gives it; ``words`` lists start, end, word and the bits of doubt it leaves, by start. Each input row gives
    one row: null and empty texts have neither, rows equal in id and text have the same, and an id may be null
    or repeated.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = write_down(texts.select("doc_id", "text_hash", identifiers(F.col("text")).alias("identifiers")))
    words = _places(texts, _disclosing(texts, write_down(_companions(found))))
    joined = found.join(words, _same_text("doc_id", "text_hash"), "left")
    none = F.array().cast(words.schema["words"].dataType)
    return joined.select("doc_id", "text_hash", F.transform("identifiers", lambda i: i.dropFields("rank", "near")).alias("identifiers"),
                         F.coalesce("words", none).alias("words"))


def _masked(text: Column, kind: str) -> Column:
    """A text with the identifiers of one kind replaced by the kind's name in angle brackets."""
    def join(matches: Column) -> Column:
        replaced = F.transform(matches, lambda m: F.concat(
            m["left"], F.when(is_identifier(kind, m["value"]), f"<{kind}>").otherwise(m["value"])))
        return F.when(F.size(matches) == 0, text).otherwise(F.concat(F.array_join(replaced, ""), matches[F.size(matches) - 1]["right"]))

    return _once(find_all(text, F.lit(PATTERNS[kind])), join)


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with personal data taken out of ``text``; all other columns stay.

    Identifiers become the name of their kind, disclosing words ``<word>`` or, where they leave next to no
    doubt, nothing. A null text stays null.
    """
    found = find_personal_data(documents).dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("words").alias("disclosing"))
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"))
    joined = rows.join(found, _same_text("row.doc_id", F.xxhash64("row.text")), "left").select("row", "disclosing", F.col("row.text").alias("text"))
    text = F.col("text")
    for kind in PATTERNS:
        joined = joined.withColumn("text", _masked(text, kind))
    for mask, holds in (("", lambda w: w["bits"] <= REMOVE_BITS), ("<word>", lambda w: w["bits"] > REMOVE_BITS)):
        words = F.array_distinct(F.transform(F.filter("disclosing", holds), lambda w: w["word"]))
        pattern = F.concat(F.lit(f"(?<!<){WORD_START}(?:"), F.concat_ws("|", words), F.lit(f"){WORD_END}"))
        joined = joined.withColumn("text", F.when(F.size(words) > 0, F.regexp_replace(text, pattern, F.lit(mask))).otherwise(text))
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
