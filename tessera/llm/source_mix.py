"""Mixing of sources to target weights by weighted fair queueing, in built-in column functions only.

Every source is a queue of its documents in shuffled order. A document's virtual time is the number of
words queued up to it, divided by the weight of its source, so sources advance at the speed of their
weights. The mix is all documents in the order of virtual time, up to the time at which the budget of
words is spent. A source that runs out starts again, as often as `max_epochs` allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import write_down
from tessera.operators.ranking import join_null_safe
from tessera.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's queue is summed in so many parts, so that no source has to pass through one task.
PARTS_LOG2 = 10


def _targets(sources: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: int) -> DataFrame:
    """One row per source: its weight and the virtual time `cut` at which the budget is spent.

    At virtual time t a source has given `weight * t` words, or all its epochs if those are fewer. The
    sources exhausted at the cut are those whose end comes before the budget is spent.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sources.withColumn("weight", weight)
    rows = rows.withColumn("most", F.col("source_size") * float(max_epochs)).withColumn("end", F.col("most") / F.col("weight"))
    all_rows, until = Window.partitionBy(), Window.orderBy("end").rangeBetween(Window.unboundedPreceding, 0)
    left = F.sum("weight").over(all_rows) - F.sum("weight").over(until)
    words = F.sum("source_size").over(all_rows) * float(budget)
    rows = rows.withColumn("words", words).withColumn("over", F.sum("most").over(until) + F.col("end") * left <= F.col("words"))
    open_weight = F.sum(F.when(~F.col("over"), F.col("weight"))).over(all_rows)
    spent = F.coalesce(F.sum(F.when(F.col("over"), F.col("most"))).over(all_rows), F.lit(0.0))
    rows = rows.withColumn("cut", F.coalesce((F.col("words") - spent) / open_weight, F.max("end").over(all_rows)))
    target = F.least(F.col("most"), F.col("cut") * F.col("weight"))
    return rows.select("source", "source_size", "weight", "cut", target.alias("target"))


def _queue(docs: DataFrame, text: str, key: str, source: str, parts_log2: int = PARTS_LOG2) -> DataFrame:
    """Every document's size and its place in the queue of its source; ``part`` is the stretch that holds the place."""
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    # Documents without a key are shuffled by their texts, or they would all stand in one place.
    place = F.when(F.col(key).isNull(), F.xxhash64(text, F.lit("mix"))).otherwise(F.xxhash64(key, F.lit("mix")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(key).alias("id"), F.col(source).alias("source"),
                       size.alias("size"), place.alias("place"))
    return rows.withColumn("part", F.shiftright("place", 64 - parts_log2))


def _offsets(queue: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: int) -> DataFrame:
    """One row per part of a queue: its words, those queued before it, and what `_targets` says of its source."""
    parts = cut_lineage(queue.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    return join_null_safe(offsets, _targets(sources, weights, budget, max_epochs), ["source"])


def _visits(offsets: DataFrame, max_epochs: int, tasks: int) -> DataFrame:
    """Add ``visits``: the copies of each part that the mix reaches, each with every task that it goes to.

    Tasks own consecutive spans of virtual time, from ``low`` to below ``high``, with about as many words each. A copy
    of a part goes to all tasks whose span it touches; parts beyond the cut go to none.
    """
    time = lambda n, words: (F.col("source_size") * n + words) / F.col("weight")
    copies = offsets.select("*", F.explode(F.array(*map(F.lit, range(max_epochs)))).alias("n"))
    copies = copies.select("part_size", "cut", time(F.col("n"), F.col("before")).alias("start")).where("start <= cut AND part_size > 0")
    bounds = copies.agg(F.percentile("start", [k / tasks for k in range(tasks)], F.col("part_size")).alias("bounds"))
    task_at = lambda t: F.size(F.filter("bounds", lambda low: low <= t)) - 1

    def visits(n: int) -> Column:
        start, end = time(n, F.col("before")), F.least(time(n, F.col("before") + F.col("part_size")), F.col("cut"))
        visit = lambda task: F.struct(F.lit(n).alias("n"), task.alias("task"), F.get("bounds", task).alias("low"), F.get("bounds", task + 1).alias("high"))
        reached = (start <= F.col("cut")) & (F.col("part_size") > 0)
        return F.when(reached, F.transform(F.sequence(task_at(start), task_at(end)), visit)).otherwise(F.array())

    return offsets.crossJoin(bounds).withColumn("visits", F.concat(*map(visits, range(max_epochs)))).drop("bounds")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    budget: float = 1.5,
    max_epochs: int = 2,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return ``key, size, source_size, target, times, taken`` for every row of ``docs``.

    ``size`` is the number of words of the text (0 for null). Sources in the order of their names, null
    last, take ``weights`` in turn and share ``budget`` times all words; none gives more than ``max_epochs``
    times its own. ``times`` holds the virtual time of each copy of the document in the mix, and ``taken``
    its words over all copies. Whole documents are taken, so a source misses its target by half a document
    at most. The shuffle depends on keys alone, or on the text where the key is null: reruns agree. Rows with
    equal keys are separate documents. A document without words is never taken. Other columns are ignored;
    an empty table gives an empty result.
    """
    queue = cut_lineage(_queue(docs, text, key, source).drop("row"))
    within = Window.partitionBy("source", "part").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    offsets = _offsets(queue, weights, budget, max_epochs)
    placed = join_null_safe(queue.withColumn("until", F.sum("size").over(within)), offsets, ["source", "part"])
    middle = F.col("before") + F.col("until") - F.col("size") / 2
    copies = [(F.col("source_size") * n + middle) / F.col("weight") for n in range(max_epochs)]
    placed = placed.withColumn("times", F.filter(F.array(*copies), lambda time: (time <= F.col("cut")) & (F.col("size") > 0)))
    taken = F.size("times") * F.col("size")
    return placed.select(F.col("id").alias(key), "size", "source_size", "target", "times", taken.cast("long").alias("taken"))


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    budget: float = 1.5,
    max_epochs: int = 2,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out as `mix_sources` says, in mixing order.

    Rows with null or equal keys are separate documents here too. Whole rows are shuffled once, straight to the
    task that holds their time in the mix, and those that the mix leaves out mostly not at all.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Parts much smaller than a task, since one that touches two tasks goes to both.
    queue = _queue(docs, text, key, source, max(PARTS_LOG2, (4 * tasks).bit_length()))
    offsets = _visits(_offsets(queue, weights, budget, max_epochs), max_epochs, tasks)
    # Written down, so that Spark knows how few there are before it decides whether to shuffle the rows.
    offsets = write_down(offsets.select("source", "part", "before", "source_size", "weight", "cut", "visits"))

    # Rows alike in key and size are told apart by number, so that all tasks put them in the same order.
    numbered = queue.withColumn("number", F.monotonically_increasing_id()).where("size > 0")
    copies = join_null_safe(numbered, offsets, ["source", "part"]).select("*", F.explode("visits").alias("visit")).select("*", "visit.*")
    copies = copies.drop("visits", "visit").repartitionById(tasks, "task")
    within = Window.partitionBy("task", "n", "source", "part").orderBy("place", "id", "size", "number").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    placed = copies.withColumn("time", (F.col("source_size") * F.col("n") + middle) / F.col("weight"))
    own = (F.col("time") >= F.col("low")) & (F.col("high").isNull() | (F.col("time") < F.col("high")))
    return placed.where(own & (F.col("time") <= F.col("cut"))).sortWithinPartitions("time", "id").select("row.*")
