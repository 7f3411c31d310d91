"""Mixing sources to target weights by a low-discrepancy schedule.

**Targets.** Sources share the mix by weight.  A source gives at most ``most_repeats``
times its own words; what it cannot give is shared among the others by weight.

**Schedule.** The mix is a row of slots of equal length.  Slot ``i`` looks at the point
``i * g mod N``, where ``g / N`` is close to the golden ratio, so successive points fall
evenly everywhere.  The points are mapped through the sources' cumulative numbers of
slots.  As ``g`` and ``N`` have no common factor every point occurs once.  Each source thus
gets exactly the slots that it is due, spread as evenly as can be.

**Blocks.** A source's documents are shuffled and laid end to end, over again where it
repeats, and cut into blocks as long as a slot.  Its n-th slot takes its n-th block.

Running totals within a source are taken in two steps, over chunks and within them, so a
source with a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.llm.columns import n_words
from geodensity.sources.tables import read_table

BLOCK_WORDS = 1024
CHUNKS = 256
"""Chunks of a source's shuffled documents, and of the whole schedule."""
BINS = 1024
"""Parts of the schedule's points, for finding a point's source by an equal key."""
GOLDEN = (5**0.5 - 1) / 2


def before(rows: DataFrame, by: str, chunk: str, order: list[str], value: Column) -> DataFrame:
    """``rows`` with ``before``: the sum of ``value`` over the rows of the same ``by`` ahead in ``chunk, order``."""
    whole = rows.groupBy(by, chunk).agg(F.sum(value).alias("sum"))
    ahead = Window.partitionBy(by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    start = whole.select(by, chunk, F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy(by, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("inner", F.coalesce(F.sum(value).over(within), F.lit(0))).join(start, [by, chunk]).withColumn(
        "before", F.col("start") + F.col("inner")).drop("start", "inner")


def targets(sources: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """``sources`` (``key, source, source_size``) with ``target``, and with ``first_slot, slots``.

    Sources in order of their names, null last, take the weights in turn.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))).cast("double")
    rows = sources.withColumn("weight", weight).withColumn("most", F.col("source_size").cast("double") * most_repeats)
    # sources reach their most in the order of most / weight; the first one that need not reach it sets the level
    rising = Window.orderBy(F.col("most") / F.col("weight"), "key")
    ahead, onwards = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(ahead), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)
    rows = rows.withColumn("level", level).withColumn("n", F.row_number().over(rising))
    free = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("n", "level"))
    target = F.least("most", F.coalesce(F.min(free).over(everything)["level"] * F.col("weight"), F.col("most")))
    slots = F.ceil(F.round("target") / BLOCK_WORDS)
    return rows.withColumn("target", target).withColumn("slots", slots).withColumn(
        "first_slot", F.coalesce(F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select(
        "key", "source_size", "target", "slots", "first_slot")


def schedule(sources: DataFrame) -> DataFrame:
    """``slot, key, block``: which block of which source each slot of the mix takes."""
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    step = max(1, round(total * GOLDEN))
    while gcd(step, total or 1) > 1:
        step += 1
    width = -(-total // BINS) or 1
    # the product needs more than 64 bits in a long schedule
    point = ((F.col("id").cast("decimal(19,0)") * F.lit(step).cast("decimal(19,0)")) % F.lit(total or 1)).cast("long")
    slots = sources.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("point")).withColumn(
        "bin", F.floor(F.col("point") / width))
    last = F.col("first_slot") + F.col("slots") - 1
    bins = sources.where("slots > 0").select("key", "first_slot", last.alias("last_slot"), F.explode(
        F.sequence(F.floor(F.col("first_slot") / width), F.floor(last / width))).alias("bin"))
    drawn = slots.join(bins, "bin").where("point between first_slot and last_slot").select(
        "slot", "key", F.floor(F.col("slot") * CHUNKS / (total or 1)).alias("chunk"))
    return before(drawn, "key", "chunk", ["slot"], F.lit(1)).select("slot", "key", F.col("before").alias("block"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
        most_repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """``(sizes, pieces)``: every document's source and target, and what each slot of the mix takes.

    ``docs`` needs a unique ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``share`` is the length of the mix relative to all words.  ``sizes`` has ``doc_id, size,
    source_size, target``.  ``pieces`` has ``slot, doc_id, pass, start, words``: the words of a
    document from ``start`` on that a slot takes, in the source's n-th ``pass``, from 0.  A null
    text has no words and is in no slot; a null source is one of its own.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    order = F.xxhash64("doc_id")
    chunk = F.floor(F.shiftrightunsigned(order, 1) / F.lit(2.0**63) * CHUNKS)
    sized = stored(docs.select("doc_id", "source", key.alias("key"), n_words(F.col("text")).alias("size"),
                               order.alias("order"), chunk.alias("chunk")))
    sources = stored(targets(sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size")),
                             weights, share, most_repeats))

    laid = before(sized, "key", "chunk", ["order", "doc_id"], F.col("size")).where("size > 0").join(sources, "key")
    taken = F.round("target").cast("long")
    passes = laid.select("key", "doc_id", "size", taken.alias("end"), "source_size", "before",
                         F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("pass")).withColumn(
        "from", F.col("pass") * F.col("source_size") + F.col("before")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), F.col("end"))).where("from < to")
    blocks = passes.select("*", F.explode(F.sequence(
        F.floor(F.col("from") / BLOCK_WORDS), F.floor((F.col("to") - 1) / BLOCK_WORDS))).alias("block"))
    first = F.greatest("from", F.col("block") * BLOCK_WORDS)
    pieces = blocks.join(schedule(sources), ["key", "block"]).select(
        "slot", "doc_id", "pass", (first - F.col("from")).alias("start"),
        (F.least("to", (F.col("block") + 1) * BLOCK_WORDS) - first).alias("words"))
    return sized.join(sources, "key").select("doc_id", "size", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a document appears once for each pass that takes at least half of it.

    The rows of every partition follow the schedule.  Columns are those of ``docs``.
    """
    sizes, pieces = mix(docs)
    passes = pieces.groupBy("doc_id", "pass").agg(F.min("slot").alias("_slot"), F.sum("words").alias("_words")).join(
        sizes.select("doc_id", "size"), "doc_id").where("2 * _words >= size").select("doc_id", "_slot")
    return docs.join(passes, "doc_id").sortWithinPartitions("_slot").select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each stored document, beside its source's target."""
    sizes, pieces = mix(read_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
