"""Secrets in texts: known forms, and strings too random to be language.

Known forms are assignments to names such as ``password``, access key ids and long
hexadecimal numbers.  Other secrets show by their entropy.  A window slides over every
long string of the characters that keys are made of.  Its entropy follows from the sum
of ``n * log2(n)`` over its characters' counts ``n``, and one step changes only the
counts of the character that enters and of the one that leaves.  Each character class
has its own least entropy, as random hexadecimal digits vary less than random letters.
Strings on the allow-list are passed over.

``regexp_extract_all`` gives matches without their places.  Splitting by the same
pattern gives what lies between them, and the lengths of both add up to the places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.llm.columns import let
from geodensity.sources.tables import read_table

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
CLASSES = (
    (r"\A[0-9]+\z", 9.0), (r"\A[0-9a-fA-F]+\z", 2.9), (r"\A[a-z0-9]*[0-9][a-z]+[0-9][a-z0-9]*\z", 3.4),
    (r"\A[A-Z0-9]*[0-9][A-Z]+[0-9][A-Z0-9]*\z", 3.34), (r"\A(?:[a-z0-9]+|[A-Z0-9]+)\z", 3.9),
    (r"\A[A-Za-z0-9+=]*[0-9][A-Za-z0-9+=]*\z", 3.64), (r"[0-9]", 3.9))
"""Patterns of the classes and each one's least entropy in bits; the first that fits counts.
Of random strings of 16, 36, 32 and 62 characters, 99% of windows reach 2.9, 3.4, 3.34 and 3.64.
Words with one number, and those joined by signs, come as high, so for such strings more is asked.
Digits alone and strings without a digit are never secrets."""
ALLOWED = (r"\A//", r"(?i)example|sample|dummy|placeholder", r"\A[A-Za-z]+([_/=-]+[A-Za-z0-9]{1,9})+\z")
"""Addresses, documented examples, and words joined to names or paths."""
SPAN = "array<struct<start:int,kind:int,end:int>>"


def located(text: Column, pattern: str, usable: Column | None = None) -> Column:
    """The matches of ``pattern`` in order, as structs ``start, end, value`` in code points."""
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(between: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        first = F.struct(F.lit(0).alias("at"), F.lit(0).alias("i"), empty.alias("found"))
        def step(a: Column, m: Column) -> Column:
            start = a["at"] + F.length(F.get(between, a["i"]))
            return F.struct((start + F.length(m)).alias("at"), (a["i"] + 1).alias("i"), F.array_append(a["found"], F.struct(
                start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"))).alias("found"))
        return F.aggregate(matches, first, step)["found"]

    return F.when(text.rlike(pattern), let(F.split(text, pattern, -1), place)).otherwise(empty)


def _weight(n: Column) -> Column:
    return n * F.log2(F.greatest(n, F.lit(1)))


def random_part(value: Column, least: Column) -> Column:
    """``first, last``: where the windows of a string with at least so much entropy begin and end; null if none has."""
    def slide(chars: Column) -> Column:
        def times(c: Column, start: Column, size: Column) -> Column:
            return F.size(F.filter(F.slice(chars, start, size), lambda x: x == c))

        def step(a: Column, i: Column) -> Column:
            # window before: characters i - WINDOW to i - 1, counted from 1
            start = F.greatest(i - WINDOW, F.lit(1))
            leaving = times(F.get(chars, i - WINDOW - 1), start, i - start)
            kept = F.greatest(i - WINDOW + 1, F.lit(1))
            entering = times(F.get(chars, i - 1), kept, i - kept)
            total = (a["sum"] - F.when(i > WINDOW, _weight(leaving) - _weight(leaving - 1)).otherwise(0.0)
                     + _weight(entering + 1) - _weight(entering))
            high = (i >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= least)
            return F.struct(total.alias("sum"), F.when(high, F.coalesce(a["first"], i - WINDOW)).otherwise(a["first"]).alias("first"),
                            F.when(high, i).otherwise(a["last"]).alias("last"))

        nothing = F.lit(None).cast("int")
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), F.struct(
            F.lit(0.0).alias("sum"), nothing.alias("first"), nothing.alias("last")), step)

    return let(F.split(value, ""), slide)


def _random_spans(text: Column, known: Column) -> Column:
    """Spans of high entropy outside the ``known`` ones."""
    def threshold(value: Column) -> Column:
        out = F.lit(9.0)
        for pattern, bits in reversed(CLASSES):
            out = F.when(value.rlike(pattern), bits).otherwise(out)
        return out

    def allowed(value: Column) -> Column:
        return value.rlike("|".join(f"(?:{p})" for p in ALLOWED))

    open_ = F.filter(located(text, CANDIDATE), lambda c: (threshold(c["value"]) < 9.0) & ~allowed(c["value"])
                     & ~F.exists(known, lambda k: (k["start"] < c["end"]) & (k["end"] > c["start"])))
    spans = F.transform(open_, lambda c: let(random_part(c["value"], threshold(c["value"])), lambda p: F.struct(
        (c["start"] + p["first"]).alias("start"), F.lit(3).alias("kind"), (c["start"] + p["last"]).alias("end"))))
    return F.filter(spans, lambda s: s["start"].isNotNull()).cast(SPAN)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, known, found``: each document's spans of the known forms, and all spans.

    Spans are structs ``start, kind, end`` in code points, the end exclusive, sorted; ``kind``
    is a place in ``KINDS``.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Null and empty texts have no spans.  The plan has no shuffle.
    """
    def as_spans(matches: Column, kind: int) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    text = F.coalesce(F.col("text"), F.lit(""))
    # a failing assignment takes its characters too, so its length is judged after matching
    assigned = F.filter(located(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 8)
    known = F.concat(as_spans(assigned, 0), as_spans(located(text, ACCESS), 1), as_spans(located(text, HEX), 2))
    return docs.select("doc_id", let(F.array_sort(known.cast(SPAN)), lambda k: F.struct(
        k.alias("known"), F.array_sort(F.concat(k, _random_spans(text, k))).alias("found"))).alias("s")).select("doc_id", "s.*")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each known form every stored document holds, and where all secrets lie."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kind = F.transform("known", lambda s: s["kind"])
    count = [(F.size(kind) - F.size(F.array_remove(kind, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *count, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
