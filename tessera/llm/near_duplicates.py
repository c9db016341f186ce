"""Groups of near-duplicate texts: MinHash signatures joined by coordinate, then exact comparison.

A text is the set of its five-word shingles. Texts with equal sets are one class from the start, so copies
cost nothing further. A class is posted under coordinates of its signature and their values; classes in
the same list are compared by whole signatures, and those with enough equal coordinates are connected.
Each cluster so connected is then compared on full shingle sets, and only links confirmed there count.
Long lists are cut into blocks, and every two blocks meet in a task of their own, so no task holds more than
two blocks. In a large cluster, each block of texts first meets some representatives of the whole cluster.
Texts that hang together by then need no further comparison with each other; only the rest meets every block.
Tasks report which members hang together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.hashing import mix, shingle_set
from tessera.llm.seen_twice import only_among, seen_twice
from tessera.llm.texts import bound_batches, groups, write_down, written_meanwhile
from tessera.session import cut_lineage

COORDINATES = 64
#: Texts that are 75% alike agree on 48 coordinates on average, and on fewer than 31 in one of a million pairs.
MIN_EQUAL = 31
#: Coordinates are posted three at a time, so that texts with no more in common than a widespread passage
#: rarely meet. Texts that are 75% alike miss each other in all 42 lists in one of a hundred million pairs.
POSTED = np.array([(k, (k + a) % 63, (k + b) % 63) for a, b in ((21, 42), (10, 31)) for k in range(21)])
#: Rows in a block of texts, and in a block of signatures, which are much smaller.
BLOCK = 256
BRIEF_BLOCK = 1024
#: Members of a large cluster that all others are compared with first, on average.
REPRESENTATIVES = 64
_KEYS = np.random.default_rng(20).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least of the set's hashes under each of 64 hash functions, as 32-bit numbers."""
    least = np.full(COORDINATES, (1 << 32) - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096, None] * _KEYS >> np.uint64(32)
        np.minimum(least, part.min(axis=0), out=least)
    return least.astype(np.uint32)


def postings(packed: bytes) -> np.ndarray:
    """One number for each three posted coordinates and their values."""
    first, second, third = np.frombuffer(packed, np.uint32).astype(np.uint64)[POSTED].T
    return mix(mix(first << np.uint64(32) | second) + (third << np.uint64(8) | np.arange(len(POSTED), dtype=np.uint64)))


def hang_together(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with, directly or not."""
    linked = linked | np.eye(len(linked), dtype=bool)
    first = np.arange(len(linked), dtype=np.int32)
    while True:
        lower = np.where(linked, first, np.int32(len(first))).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def equal_coordinates(briefs: np.ndarray) -> np.ndarray:
    """How many coordinates each two signatures share, judged by the last byte of each."""
    equal = np.zeros((len(briefs), len(briefs)), np.uint8)
    for column in briefs.T:
        equal += column[:, None] == column
    return equal


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two sets share at least `percent` of their union, exactly."""
    sizes = np.array([len(s) for s in sets])
    values, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(counts > 1) - 1
    owner, at = owner[counts[at] > 1], column[at[counts[at] > 1]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    shared = np.zeros((len(sets), len(sets)))
    width = 8192
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, width):
        a, b = np.searchsorted(at, (start, start + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], at[a:b] - start] = 1
        shared += held @ held.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def _in_blocks(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Add `pair`: rows of a group above one block are repeated for each two blocks that meet."""
    sizes = rows.groupBy(F.col(group).alias("of")).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    large = cut_lineage(sizes.where("blocks > 1"))
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("long")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    pair = F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair")
    return rows.join(large, rows[group] == large["of"], "left").select(group, pair, *[c for c in rows.columns if c != group])


def _with_representatives(members: DataFrame) -> DataFrame:
    """Add `pair`, the block of each member; in clusters above one block, some members are in all of them."""
    sizes = members.groupBy(F.col("cluster").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    large = cut_lineage(sizes.where(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    joined = members.join(large, F.col("cluster") == F.col("of"), "left")
    h = F.xxhash64("class")
    own = F.array(F.coalesce(F.pmod(h, F.col("blocks")), F.lit(0)).cast("long"))
    stands = F.pmod(F.shiftright(h, 20), F.ceil(F.col("n") / REPRESENTATIVES)) == 0
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    return joined.select("cluster", F.explode(F.when(stands, every).otherwise(own)).alias("pair"), "id", "class")


def _unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The comparisons left in clusters above one block: members by two blocks that meet, `pair`.

    Most members of a cluster hang together with its representatives, in one main part. Two blocks of that part
    need not meet.
    """
    sizes = members.groupBy(F.col("cluster").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    large = members.join(cut_lineage(sizes.where(F.col("n") > BLOCK)), F.col("cluster") == F.col("of")).select("cluster", "id", "class")
    parts = connected_components(links)
    placed = cut_lineage(large.join(parts, F.col("class") == F.col("node"), "left").select(
        "cluster", "id", "class", F.coalesce("component", "class").alias("part")))
    counts = placed.groupBy("cluster", "part").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy(F.col("cluster").alias("of")).agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("n_main"), (F.sum("n") - F.max("n")).alias("n_rest"))
    main = cut_lineage(main.where("n_rest > 0"))
    first, rest = F.ceil(F.col("n_main") / BLOCK), F.ceil(F.col("n_rest") / BLOCK)
    h, in_main = F.xxhash64("class"), F.col("part") == F.col("main")
    own = F.when(in_main, F.pmod(h, first)).otherwise(first + F.pmod(h, rest)).cast("long")
    others = F.sequence(F.when(in_main, first).otherwise(F.lit(0)).cast("long"), (first + rest - 1).cast("long"))
    numbered = placed.join(main, F.col("cluster") == F.col("of")).select("cluster", "id", "class", own.alias("own"), others.alias("others"), (first + rest).alias("blocks"))
    pair = F.transform("others", lambda b: (F.least(b, F.col("own")) * F.col("blocks") + F.greatest(b, F.col("own"))).cast("long"))
    return numbered.select("cluster", F.explode(pair).alias("pair"), "id", "class")


def _links(rows: DataFrame, group: str, member: str, linked) -> DataFrame:
    """Links `u, v` that connect what `linked` connects among the rows of each group and pair of blocks."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, 2):
            if table.num_rows > 1:
                members = table.column(member).to_numpy()
                first = hang_together(linked(table))
                hanging = np.flatnonzero(first != np.arange(len(first)))
                if len(hanging):
                    yield pa.record_batch([pa.array(members[hanging]), pa.array(members[first[hanging]])], ["u", "v"])

    # A stated number of tasks: the work is in comparing, so few bytes must not mean few tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(tasks, group, "pair").sortWithinPartitions(group, "pair")
    return dealt.mapInArrow(found, "u long, v long").distinct()


def group_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Return ``key, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are linked if they share at least ``percent`` of the union of their shingles: distinct runs of
    ``words`` words, A-Z in lower case; a shorter text is one run. ``component_id`` is the least key reachable
    over links, and ``kept`` marks the rows that have it. A text that is null or without words has no
    shingles and no links, and so has a row with a null key, whose component is null and which is kept. Rows
    with equal keys are compared like any others. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, signatures = [], [], []
            for t in batch.column(1):
                shingles = shingle_set(t.as_py().lower(), words)
                sizes.append(len(shingles))
                classes.append(np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.record_batch(columns, ["id", "n_shingles", "class", "signature"])

    fields = [rows.schema["id"], StructField("n_shingles", LongType()), StructField("class", LongType()), StructField("signature", BinaryType())]
    sketches = cut_lineage(rows.mapInArrow(sketched, StructType(fields)))
    linkable = sketches.where("class IS NOT NULL AND id IS NOT NULL")
    classes = cut_lineage(linkable.groupBy("class").agg(F.min("id").alias("id"), F.min("signature").alias("signature")))

    repeats = seen_twice(classes.select("signature"), postings)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_repeat = repeats.get().may_repeat
        for batch in batches:
            packed = batch.column(1).to_pylist()
            if packed:
                lists = np.concatenate(list(map(postings, packed)))
                chosen = np.flatnonzero(may_repeat(lists))
                brief = [np.frombuffer(p, np.uint8)[::4].tobytes() for p in packed]
                at = pa.array(chosen // len(POSTED))
                yield pa.record_batch([pa.array(lists[chosen].view(np.int64)), batch.column(0).take(at), pa.array(brief, pa.binary()).take(at)], ["list", "class", "brief"])

    lists = classes.select("class", "signature").mapInArrow(posted, "list long, class long, brief binary")
    alike = lambda table: equal_coordinates(np.frombuffer(b"".join(table.column("brief").to_pylist()), np.uint8).reshape(-1, COORDINATES)) >= MIN_EQUAL
    # A class repeats its signature in each list, which a compressed table stores once.
    with written_meanwhile(lists) as lists:
        lists = _in_blocks(lists, "list", "class", BRIEF_BLOCK)
        clusters = connected_components(_links(lists, "list", "class", alike))

    members = cut_lineage(classes.join(clusters, F.col("class") == F.col("node")).select("id", "class", F.col("component").alias("cluster")))

    def confirmed(table: pa.Table) -> np.ndarray:
        sets = [shingle_set(t.lower(), words) for t in table.column("text").to_pylist()]
        # A row that only shares its key with the member has another set, and no part in this.
        right = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64) == table.column("class").to_numpy()
        return similar(sets, percent) & right & right[:, None]

    def compare(dealt: DataFrame) -> DataFrame:
        # Written down, so that Spark knows how few there are before it decides whether to shuffle all texts.
        dealt = write_down(dealt)
        return cut_lineage(_links(only_among(rows, dealt, "id").join(dealt, "id").select("cluster", "pair", "class", "text"), "cluster", "class", confirmed))

    links = compare(_with_representatives(members))
    unsettled = cut_lineage(_unsettled(members, links))
    if not unsettled.isEmpty():
        links = links.union(compare(unsettled))
    components = connected_components(links)

    placed = sketches.drop("signature").join(components, F.col("class") == F.col("node"), "left")
    placed = placed.withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "class"))).drop("node")
    least = cut_lineage(placed.where("component IS NOT NULL").groupBy(F.col("component").alias("of")).agg(F.min("id").alias("least")))
    found = placed.join(least, F.col("component") == F.col("of"), "left").withColumn("component_id", F.coalesce("least", "id"))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
