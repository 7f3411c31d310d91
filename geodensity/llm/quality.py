"""A quality classifier for graded ratings: cumulative-link (ordinal) regression.

Every document has one score, a sum of weights shared by all grades, and ordered
thresholds cut the line of scores into grades: the probability of a grade up to
``k`` is ``sigmoid(threshold[k] - score)``.  So grades need no distances between
them, only an order.  The model gives the expected grade and the probability of the
top grade, by which documents are selected.

The features are hashed text: which words occur, and how often each run of three
bytes occurs for the text's length.  Words show what a text speaks of, byte runs
how it is written: capitals, symbols, tables, stuttering.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.llm.text import BARE, slices, word_hashes
from geodensity.sources.tables import read_table

BITS = 18
"""Words and byte runs have 2**BITS weights each."""
RUN_SCALE = 100.0
SAMPLE = 6_000
"""The model is fitted on at most so many rated documents."""
STEPS, RATE, SHRINK = 200, 0.1, 1e-4
LEAST_USES, LEAST_DEVIATIONS = 5, 6.0
"""A feature gets a weight if so many texts have it, and its share of low grades is this unusual."""


def _word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, feature)`` of every text's distinct words."""
    words, counts = word_hashes(texts, BARE)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), counts)
    pairs = np.unique(owner << BITS | (words >> np.uint64(64 - BITS)).astype(np.int64))
    return pairs >> BITS, pairs & (1 << BITS) - 1


def _run_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, feature)`` of every run of three bytes; a text's edges count as spaces."""
    parts = [b" " + t.encode("utf-8", "surrogatepass") + b" " for t in texts]
    raw = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = owner[:-2] == owner[2:]
    return owner[:-2][whole], code[whole].astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _valued_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(owner, feature, value)``: each text's words, then its byte runs by their share of the text."""
    word_owner, word = _word_features(texts)
    owner, run = _run_features(texts)
    pairs, times = np.unique(owner << BITS | run, return_counts=True)
    run_owner, length = pairs >> BITS, np.bincount(owner, minlength=len(texts))
    return (np.concatenate([word_owner, run_owner]), np.concatenate([word, (pairs & (1 << BITS) - 1) + (1 << BITS)]),
            np.concatenate([np.ones(len(word)), RUN_SCALE * times / length[run_owner]]))


def _telling(texts: pa.Array, grades: np.ndarray, n_grades: int) -> np.ndarray:
    """Which features separate the texts at some grade, as a mask over all features."""
    uses, lows, done = np.zeros(2 << BITS), np.zeros((n_grades - 1, 2 << BITS)), 0
    for _, part in slices(texts):
        owner, column, _ = _valued_features(part)
        uses += np.bincount(column, minlength=2 << BITS)
        for k, low in enumerate(lows):
            low += np.bincount(column, (grades <= k)[owner + done], minlength=2 << BITS)
        done += len(part)
    found = np.zeros(2 << BITS, bool)
    for k, low in enumerate(lows):
        share = (grades <= k).mean()
        chance = np.sqrt(uses * share * (1 - share) * (1 - uses / len(grades)) + 0.5)
        found |= np.abs(low - uses * share) > LEAST_DEVIATIONS * chance
    return found & (uses >= LEAST_USES)


def fit(texts: list[str], grades: np.ndarray, n_grades: int) -> tuple[np.ndarray, np.ndarray]:
    """``(weights, thresholds)``: those of the words, then of the byte runs.

    Most words say nothing about the grade, and together they would drown the few that
    do.  So a feature gets a weight only if, for some grade, the texts that have it lie
    on one side of that grade far more often than chance would have it.  Those weights
    take gradient steps with rates of their own on the mean log-likelihood.
    """
    rows, columns, values = [], [], []
    done = 0
    array = pa.array(texts, pa.large_string())
    # found in a pass of their own, as all features of all texts together would take far more memory than the telling ones
    telling = _telling(array, grades, n_grades)
    for _, part in slices(array):
        owner, column, value = _valued_features(part)
        kept = telling[column]
        rows.append(owner[kept] + done), columns.append(column[kept]), values.append(value[kept])
        done += len(part)
    row, column, value = map(np.concatenate, (rows, columns, values))
    used, column = np.unique(column, return_inverse=True)

    share = np.cumsum(np.bincount(grades, minlength=n_grades) + 1.0)[:-1] / (len(grades) + n_grades)
    thresholds = np.log(share / (1 - share))
    w, first, second = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used))
    for step in range(1, STEPS + 1):
        score = np.bincount(row, value * w[column], minlength=len(texts))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _sigmoid(bounds[grades + 1] - score), _sigmoid(bounds[grades] - score)
        slope = (upper + lower - 1) / len(texts)  # of the log-likelihood, by score
        gradient = np.bincount(column, value * slope[row], minlength=len(used)) - SHRINK * w
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        w += RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        within = np.maximum(upper - lower, 1e-9)
        pull = [np.sum((upper * (1 - upper) / within)[grades == k]) - np.sum((lower * (1 - lower) / within)[grades == k + 1])
                for k in range(n_grades - 1)]
        thresholds = np.maximum.accumulate(thresholds + np.array(pull) / len(texts))
    weights = np.zeros(2 << BITS)
    weights[used] = w
    return weights, thresholds


def scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    owner, word = _word_features(texts)
    total = np.bincount(owner, weights[word], minlength=len(texts))
    owner, run = _run_features(texts)
    length = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    return total + RUN_SCALE * np.bincount(owner, weights[(1 << BITS) + run], minlength=len(texts)) / length


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int = 3,
               sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray] | None:
    """The model for ``ratings`` (``doc_id, grade`` from 0 to ``n_grades`` - 1) of ``docs``.

    It is fitted in one task on at most ``sample`` rated documents with a text,
    always the same ones.  Returns None if there are none.
    """
    chosen = ratings.where(F.col("grade").between(0, n_grades - 1)).select(
        "doc_id", F.col("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "grade").limit(sample)
    rated = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, grades = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            grades += batch.column(1).to_pylist()
        if texts:
            weights, thresholds = fit(texts, np.array(grades, np.int64), n_grades)
            yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()]), pa.array([thresholds.tolist()])],
                                  names=["weights", "thresholds"])

    # one order of rows gives one model, however the tasks end
    model = rated.repartition(1).sortWithinPartitions("doc_id", "grade", "text").select("text", "grade").mapInArrow(
        run, "weights binary, thresholds array<double>").first()
    return model and (np.frombuffer(model["weights"], np.float32).astype(np.float64), np.array(model["thresholds"]))


def expected_grades(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, least_top: float = 0.3,
                    carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of every document, with ``expected_grade, p_top, kept``.

    ``p_top`` is the probability of the top grade, and documents with at least
    ``least_top`` are kept.  ``docs`` needs ``doc_id`` and ``text``; columns that are not
    carried are ignored.  A null text is scored as an empty one.  Without any rated
    document the grades are null and everything is kept.
    """
    model = fit_grades(docs, ratings, n_grades)
    if model is None:
        return docs.select(*carry, F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("p_top"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*dict.fromkeys([*carry, "text"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            found = [scores(texts, weights) for _, texts in slices(batch.column("text"))]
            score = np.concatenate(found) if found else np.zeros(0)
            above = 1 - _sigmoid(thresholds[None, :] - score[:, None])  # probability of a grade above each threshold
            yield pa.record_batch([*(batch.column(c) for c in carry), pa.array(above.sum(1)), pa.array(above[:, -1])],
                                  names=[*carry, "expected_grade", "p_top"])

    schema = rows.select(*carry).schema.add("expected_grade", "double").add("p_top", "double")
    return rows.mapInArrow(run, schema).withColumn("kept", F.col("p_top") >= least_top)


def label_grades(labels: DataFrame) -> DataFrame:
    """``doc_id, grade``: 0 for poor quality, 1 for good but toxic, 2 for good and clean."""
    return labels.where("quality is not null and toxic is not null").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document's expected grade and whether it is selected, learnt from the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return expected_grades(docs, label_grades(labels))
