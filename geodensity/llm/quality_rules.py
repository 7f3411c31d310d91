"""Quality rules whose thresholds adapt to each language and source.

Texts differ by language and by origin, so one fixed cutoff is too strict for some
and too lax for others.  Here every language and source has its own cutoffs, derived
from the distribution of each measure among its documents.

The distributions are quantile sketches with logarithmic buckets (DDSketch, Masson
et al., 2019): counts per bucket, so sketches merge by addition, any two runs give the
same one, and quantiles are right to 1%.  A small source would set cutoffs from a few
documents.  So each sketch is merged with that of the whole language, scaled down to
the weight of ``BORROWED`` documents, which matters little to a large source.

A measure is unusual beyond the quartiles by more than ``REACH`` times their distance.
That distance is at least the measure's least spread, as most clean texts share one
value of some measures, such as no symbols at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.llm.columns import let, words
from geodensity.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
LEAST_SPREAD = {"word_length": 0.4, "symbols": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1}
"""The measures of a document and the least distance of their quartiles."""
REACH = 3.0
BORROWED = 200
GROWTH = 1.02
"""Each bucket ends at this multiple of its start."""
GROUP = ["lang_key", "source_key"]


def _repeated_words(found: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))

    def covered(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        again = let(ordered, lambda s: F.filter(s, lambda x, i: (
            x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"]))))
        places = F.array_sort(F.transform(again, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            (a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n"), (p + 3).alias("end")))["n"]

    return let(let(F.transform(found, lambda x: F.xxhash64(x)), windows),
               lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts from which the rules are made."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        "doc_id", "lang", "source", counts.alias("counts"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("all"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("lines"),
    ).select("doc_id", "lang", "source", "counts.*", "n_symbols",
             F.col("lines.all").alias("n_lines"), (F.col("lines.all") - F.col("lines.distinct")).alias("n_dup_lines"))


def sketches(values: DataFrame, by: list[str]) -> DataFrame:
    """``by, bucket, n``: the quantile sketch of ``value``, which is not negative, per group."""
    bucket = F.when(F.col("value") > 1e-6, F.ceil(F.log("value") / F.log(F.lit(GROWTH)))).otherwise(-1_000_000)
    return values.groupBy(*by, bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).cast("double").alias("n"))


def quartiles(sketch: DataFrame, by: list[str]) -> DataFrame:
    """``by, q1, q3`` of sketches."""
    own = Window.partitionBy(*by)
    below = F.sum("n").over(own.orderBy("bucket"))
    value = F.when(F.col("bucket") == -1_000_000, 0.0).otherwise(
        2 * F.pow(F.lit(GROWTH), F.col("bucket")) / (GROWTH + 1))
    ranked = sketch.select(*by, value.alias("value"), (below / F.sum("n").over(own)).alias("share"))
    return ranked.groupBy(*by).agg(*[
        F.min(F.when(F.col("share") >= q - 1e-9, F.col("value"))).alias(name) for name, q in (("q1", 0.25), ("q3", 0.75))])


def cutoffs(values: DataFrame) -> DataFrame:
    """``lang_key, source_key, limits``: a map from each measure to its lowest and highest usual value."""
    by = [*GROUP, "measure"]
    own = sketches(values, by)
    language = own.groupBy("lang_key", "measure", "bucket").agg(F.sum("n").alias("n"))
    total = language.groupBy("lang_key", "measure").agg(F.sum("n").alias("total"))
    borrowed = own.select(*by).distinct().join(
        language.join(total, ["lang_key", "measure"]), ["lang_key", "measure"]).select(
        *by, "bucket", (F.col("n") * BORROWED / F.col("total")).alias("n"))
    merged = own.unionByName(borrowed).groupBy(*by, "bucket").agg(F.sum("n").alias("n"))
    least = F.create_map(*[F.lit(x) for item in LEAST_SPREAD.items() for x in item])
    reach = REACH * F.greatest(F.col("q3") - F.col("q1"), least[F.col("measure")])
    return quartiles(merged, by).groupBy(*GROUP).agg(F.map_from_entries(F.collect_list(F.struct(
        "measure", F.struct((F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))))).alias("limits"))


def apply_rules(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Every document's counts, ``base_failed``, ``unusual`` (its measures beyond the cutoffs) and ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    A document fails the base rule with fewer than ``least_words`` words, or with more
    than ``most_repeated`` in a hundred words in repeated three-word windows.  The others
    set the cutoffs of their language and source and are kept if none of their measures
    is unusual.  A null text has no words.  A null language or source is one of its own.
    """
    counts = stored(measured(docs))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measures = {
        "word_length": F.col("word_chars") / F.col("n_words"), "symbols": F.col("n_symbols") / F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
        "repeated_words": F.col("n_repeat_words") / F.col("n_words")}
    # a key per group that is never null, so that groups with nulls join too
    keys = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias(k) for c, k in zip(("lang", "source"), GROUP, strict=True)]
    rows = counts.select("*", *keys, failed.alias("base_failed"))
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
    limits = cutoffs(rows.where(~F.col("base_failed")).select(*GROUP, F.inline(pairs)))
    beyond = F.array_compact(F.array(*[
        F.when((value < F.col("limits")[name]["low"]) | (value > F.col("limits")[name]["high"]), F.lit(name))
        for name, value in measures.items()]))
    judged = rows.join(limits, GROUP, "left").withColumn("unusual", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(beyond))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("unusual") == 0)).alias("kept"), "unusual")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of each stored document and whether its language's and source's rules keep it."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
