"""Corpus operators against brute force, library tokenizers and planted cases, on small made-up rows."""

import base64
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import passages
from tessera.llm.byte_bpe import ByteBpe, PerfectHash
from tessera.llm.components import connected_components
from tessera.llm.fingerprints import Fingerprint, compare_with_next
from tessera.llm.language_id import LanguageId
from tessera.llm.line_dedup import drop_repeated_lines
from tessera.llm.near_duplicates import group_near_duplicates
from tessera.llm.passages import drop_repeated_passages
from tessera.llm.quality import text_quality
from tessera.llm.source_mix import mix_sources, mixed_documents
from tessera.llm.texts import write_down
from tessera.llm.token_counts import SPLIT_PATTERN, count_tokens
from tessera.llm.toxicity import Toxicity

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefghijklmnop"), RNG.integers(2, 8))) for _ in range(400)]
ODD = [None, "", " \n\t ", "x", "a<|endoftext|>b    it's ''s\x85\x1c\n\n z ", "\U0001f600 café 你好", "long " * 30_000]


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: odd ones, exact and near copies, a shared passage and shared lines; a clashing extra column."""
    base, passage, line = prose(300), prose(60), prose(12)
    texts = [*ODD, base, base, base.replace(base.split()[150], "changed"), prose(300)]
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(6)] + [f"{prose(9)}\n {line.upper()} \n{prose(5)}" for _ in range(6)]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int").repartition(5)


def rows_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = rows_of(docs)
    for r in count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids))


def test_encoding_equals_the_library_and_decodes(spark, docs):
    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, path)
    for r in docs.select("text", bpe.round_trip(F.col("text")).alias("r"), bpe.encode(F.col("text")).alias("ids")).collect():
        assert r.ids == r.r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.r.decoded) == (r.text or "").encode()


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = [str(i).encode() for i in range(3000)]
    table = PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(3000))


def test_repeated_lines(docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders, texts = defaultdict(set), rows_of(docs)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    dropped = 0
    for r in drop_repeated_lines(docs, carry=["source"]).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += r.n_dropped
    assert dropped == 5


@pytest.mark.parametrize("max_group", [8192, 1])
def test_repeated_passages(docs, monkeypatch, max_group):
    monkeypatch.setattr(passages, "MAX_GROUP", max_group)
    words = {i: t.encode().split() for i, t in rows_of(docs).items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for r in drop_repeated_passages(docs).collect():
        own = words[r.doc_id]
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < r.doc_id for j in range(50)}
        assert r.kept_text.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert (r.n_words, r.n_removed) == (len(own), len(gone))


def test_fingerprints(docs):
    texts = rows_of(docs)
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    for r in compare_with_next(docs).collect():
        text, after = texts[r.doc_id], texts[following[r.doc_id]]
        assert r.edited_text == text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert r.fingerprint == Fingerprint.of(text).hex() and r.edited_fingerprint == Fingerprint.of(r.edited_text).hex()
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert Fingerprint.of("a b c\nd e").hex() == Fingerprint.of("d e\na b c").hex()
    assert (Fingerprint.of("a b c\nd e") - Fingerprint.of("d e")).hex() == Fingerprint.of("a b c").hex()


def test_fingerprints_of_many_equal_lines():
    """A made-up log: halving its equal lines halves the common runs, and taking lines away undoes adding them."""
    line, rest = "all is well\n", "\n".join(prose(9) for _ in range(50))
    long, half = Fingerprint.of(line * 45_000 + rest), Fingerprint.of(line * 22_500 + rest)
    assert abs(long.likeness(half) - 0.8) < 0.01
    assert (long - Fingerprint.of(rest)).hex() == Fingerprint.of((line * 45_000)[:-1]).hex()


def test_near_duplicates(docs):
    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows_of(docs).items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            group[i] = min(group[j] for j, b in sets.items() if i == j or (a and b and 100 * len(a & b) >= 75 * len(a | b)))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert sum(not kept for *_, kept in found.values()) == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "u long, v long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def test_source_mix(docs):
    mix = mix_sources(docs).toPandas()
    words = {i: len(t.encode().split()) for i, t in rows_of(docs).items()}
    assert (mix["size"] == mix.doc_id.map(words)).all() and (mix.taken <= 2 * mix["size"]).all()
    assert abs(mix.drop_duplicates("source_size").target.sum() - 1.5 * sum(words.values())) < 1e-6
    assert mix.sort_values("doc_id").taken.tolist() == mix_sources(docs.repartition(2)).toPandas().sort_values("doc_id").taken.tolist()
    assert mixed_documents(docs).count() == mix.times.map(len).sum()


def test_mixed_documents_keep_the_order_and_move_once(docs, capsys):
    def shuffles(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.count(" Exchange ")

    mixed = mixed_documents(docs)
    assert shuffles(mixed) == shuffles(docs.select("*")) + 1
    planned = mix_sources(docs).select("doc_id", F.explode("times").alias("time")).orderBy("time", "doc_id").collect()
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in planned]


def test_mix_and_groups_with_null_and_repeated_ids(spark):
    """Made-up texts, some of them repeated as whole rows, some under the id of another text or none."""
    texts = [prose(100) for _ in range(40)]
    ids = [None if i % 4 == 0 else i // 2 for i in range(40)]
    rows = [(i, t, "ab"[n % 2]) for n, (i, t) in enumerate(zip(ids, texts, strict=True))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_documents(table).collect()
    planned = mix_sources(table).where("taken > 0").select("doc_id", F.explode("times")).groupBy("doc_id").count().collect()
    assert Counter(r.doc_id for r in mixed) == {r.doc_id: r["count"] for r in planned}
    assert {tuple(r) for r in mixed} <= set(rows) and abs(len(mixed) - 1.5 * 40) <= 2
    assert max(Counter(r.text for r in mixed).values()) == 2

    copies = spark.createDataFrame(rows + rows[:10] * 3 + [(None, texts[1], "a")], table.schema).repartition(3)
    numbered = write_down(corpus_pipeline.known_language(spark, copies.withColumn("lang", F.lit("xx")), ""))
    kept = corpus_pipeline.without_near_duplicates(spark, numbered, "").select(table.columns).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows))


def test_learnt_models_and_quality(spark, docs):
    """Held-out texts of two invented languages, one of them insulted with an invented word."""
    langs = {"xx": "kalo miru tesa ponde".split(), "yy": "strug whelf brint oxly".split()}
    rows = []
    for i in range(200):
        lang = "xy"[i % 2] * 2
        insult = "vile " if i % 4 == 0 else ""
        rows.append((i, " ".join(RNG.choice(langs[lang], 30)) + f" {insult}women", lang, int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    taught, rest = table.where("doc_id < 150"), table.where("doc_id >= 150")
    model = LanguageId(taught)
    assert all(r.lang == r.p.lang_pred for r in rest.select("lang", model.identify(F.col("text")).alias("p")).collect())
    assert model.identify(F.lit(None)) is not None
    odd = docs.select("text", model.identify(F.col("text")).alias("p")).collect()
    assert all((r.p.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    toxicity = Toxicity(table, taught.select("doc_id", "toxic"))
    assert all((r.s >= 0.5) == r.toxic for r in rest.select("toxic", toxicity.score(F.col("text")).alias("s")).collect())
    assert abs(toxicity.weights.get("women", 0) - toxicity.weights.get("men", 0)) < 0.5
    quality = {r.doc_id: r for r in text_quality(docs, vocabulary("piece_bpe_32k.model"), language=None).collect()}
    assert len(quality) == docs.count() and quality[0].n_words == 0 and not quality[0].kept
    assert quality[6].n_repeat_words == 30_000 and quality[6].base_failed and quality[7].kept


def test_quality_bands_of_each_language(spark):
    """Made-up prose, a link menu of few different words, and prose strewn with signs outside the vocabulary."""
    few, signs = WORDS[:24], "\U00013000 \U00013001 \U00013002 \U00013003 "
    texts = [prose(100) for _ in range(40)] + [" ".join(RNG.choice(few, 100)), signs * 3 + prose(110)]
    table = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = text_quality(table, vocabulary("piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in found)
    assert [r.kept for r in found] == [True] * 40 + [False] * 2
    assert all(0.83 * r.usual <= r.letters_per_token <= 1.6 * r.usual and r.entropy > 3 for r in found)


def test_languages_that_share_a_large_script(spark):
    """Made-up languages with words of one length: one fills the low code points, two share the same high ones."""
    high = [chr(0x4E00 + i) for i in range(600)]
    pairs = {"aa": [chr(0x3400 + i) * 2 for i in range(300)]}
    pairs |= {"yy": [a + b for a, b in zip(high, high[1:])], "zz": [b + a for a, b in zip(high, high[1:])]}
    rows = [(i, " ".join(RNG.choice(pairs[lang], 300)), lang) for i, lang in enumerate(sorted(pairs) * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageId(table.where("doc_id < 60"))
    found = table.where("doc_id >= 60").select("lang", model.identify(F.col("text")).alias("p")).collect()
    assert len(found) == 30 and all(r.lang == r.p.lang_pred for r in found)


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert count_tokens(none, vocabulary("byte_bpe_50k.json")).count() == drop_repeated_lines(none).count() == 0
    assert group_near_duplicates(none).count() == drop_repeated_passages(none).count() == 0
    assert mix_sources(none).count() == compare_with_next(none).count() == 0
