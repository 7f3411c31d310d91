"""Groups of near-duplicate documents by circulant MinHash and exact verification.

**Signatures.** MinHash needs many independent-looking permutations of the
shingles.  Circulant MinHash (Li and Li, 2022) makes them all from two: the first
scatters the shingles over a fixed range of slots, and coordinate ``k`` is the
least value of the second permutation, shifted circularly by ``k``, over the slots.

**Candidates.** A signature is cut into bands, and documents that agree on a band
are candidates.  With the default 32 bands of 4 a pair at similarity 0.75 is
missed about 5 times in a million.  Candidates of candidates form a family.  Near
copies of one page make families in which nearly every pair is a candidate, so
pairs are never listed: every document is linked to its band's smallest member
only, and whole families are compared.

**Verification.** A family's full shingle sets are compared exactly, as rows of
bits, in blocks of bounded size.  Large families are split into several blocks and
each pair of blocks is a task of its own.  A task returns the links of a spanning
forest, which leave the connected groups as all the links would, and are fewer than
its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.llm.text import FACTOR, mix, slices, word_hashes
from geodensity.operators.clusters import component_labels
from geodensity.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 32, 4
SLOTS = 1 << 18
BLOCK_DOCS = 1000
BLOCK_SHINGLES = 500_000

SECOND = np.random.default_rng(7).permutation(SLOTS).astype(np.int32)
SHIFTED = np.concatenate([SECOND, SECOND[:BANDS * ROWS]])
"""The second permutation, continued so that a shift is a plain offset."""


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of five words.

    A text with fewer words has its whole sequence as its one shingle.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    padded = np.append(words, np.zeros(SHINGLE - 1, np.uint64))
    rolled = padded[:len(words)].copy()
    for k in range(1, SHINGLE):
        rolled = rolled * FACTOR + padded[k:k + len(words)]
    rolled = mix(rolled)
    sets = []
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        if end - start >= SHINGLE:
            sets.append(np.unique(rolled[start:end - SHINGLE + 1]))
        else:
            whole = np.full(min(1, end - start), end - start, np.uint64)
            for word in words[start:end]:
                whole = whole * FACTOR + word
            sets.append(mix(whole))
    return sets


def signatures(sets: list[np.ndarray], coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash signature of each set, none of which is empty, as a row."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    # the hashes are already scattered at random, so their leading bits are the first permutation
    slots = (np.concatenate(sets) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
    out = np.empty((len(sets), coordinates), np.int32)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat(SHIFTED[k:].take(slots), starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    bands = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for r in range(ROWS):
        keys = mix(keys * FACTOR + bands[:, :, r])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = np.zeros((len(sets), BANDS), np.int64)
            same = np.zeros((len(sets), 2), np.uint64)
            if full:
                keys[full] = band_keys(signatures([sets[i] for i in full]))
                for i in full:
                    same[i] = np.bitwise_xor.reduce(sets[i]), mix(sets[i] * FACTOR).sum()
            offsets = np.cumsum([0, *(BANDS * (len(s) > 0) for s in sets)])
            yield pa.record_batch([
                batch.column(0).slice(start, len(texts)), pa.array(list(map(len, sets)), pa.int64()),
                pa.array(same[:, 0].view(np.int64)), pa.array(same[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[full].ravel())),
            ], names=["doc_id", "n_shingles", "same_a", "same_b", "bands"])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same groups as all pairs of sets with enough in common.

    Pairs ``(i, j)`` count when 100 * intersection >= ``percent`` * union.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # what one set alone holds is in no intersection
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[codes]
    owner = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    bits = np.zeros((len(sets), max(1, int((uses > 1).sum()) + 63) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        other = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        other = other[100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i])]
        if not len(other):
            continue
        shared = np.bitwise_count(bits[other] & bits[i]).sum(axis=1, dtype=np.int64)
        for j in other[100 * shared >= percent * (sizes[other] + sizes[i] - shared)].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _families(bands: DataFrame) -> DataFrame:
    """``id, label``: documents that agree on a band with another one, by family."""
    keyed = bands.select("doc_id", F.explode("bands").alias("key"))
    pivots = keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    return component_labels(keyed.join(pivots.select("key", "b"), "key").select(F.col("doc_id").alias("a"), "b"))


def _blocks(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """``doc_id, family, x, y``: which tasks, one for each pair of a family's blocks, need a document."""
    members = families.join(sizes, F.col("id") == F.col("doc_id")).select("doc_id", "label", "n_shingles")
    total = members.groupBy("label").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return members.join(total, "label").withColumn("own", own).select(
        "doc_id", F.col("label").alias("family"), "own",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "doc_id", "family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked when their sets of distinct five-word shingles have at
    least ``percent`` in a hundred in common; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  A-Z count as a-z.  ``docs`` needs a unique
    BIGINT ``doc_id`` and ``text``; other columns are ignored.  A document with
    fewer than five words has its whole sequence as its only shingle.  Documents
    without a word, or with a null text, are linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, same_a long, same_b long, bands array<long>"))
    # documents with one and the same set are represented by the smallest id from here on
    same = ["n_shingles", "same_a", "same_b"]
    first = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    kept = sketches.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    families = stored(_families(kept))
    blocks = _blocks(families, sketches.select("doc_id", "n_shingles"))

    def verify(table: pa.Table) -> pa.Table:
        ids, texts = table.column("doc_id").to_numpy(), table.column("text").combine_chunks()
        sets = [s for _, part in slices(texts) for s in shingle_sets(part)]
        links = np.array(spanning_links(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    links = docs.join(blocks, "doc_id").groupBy("family", "x", "y").applyInArrow(verify, "a long, b long")
    groups = component_labels(links)
    firsts = first.join(groups, F.col("first") == F.col("id"), "left").select(
        *same, F.coalesce("label", "first").alias("component_id"))
    return sketches.select("doc_id", *same).join(firsts, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document's near-duplicate group, of which the smallest id is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
