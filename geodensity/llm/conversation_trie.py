"""The trie of conversations that begin alike, with what sharing their beginnings saves.

Conversations that branch off from one another repeat its first turns.  Here each one is
the head of a base conversation and its own later turns.  A model that keeps the state of
common beginnings reads every node of their trie once instead of once for each conversation.

**Fingerprints.** A sequence of turns has the fingerprint ``(B**n, h)``, ``h`` being a polynomial in
its turns' digests modulo a prime.  Two such pairs combine into that of the joined sequence, so
a rebuilt conversation's prefixes come from the head's fingerprint and those of its own later
turns.  The rebuilt texts never exist, and each turn is read once.  Conversations that share
a base are read one after another, and only the base's head is remembered.

**Equality.** A turn is stored under the digest of its role and text.  All members of a node must
have the same last turn and the same parent, which by induction makes their sequences equal.

**Subtrees.** A node is represented by its smallest member, and a conversation represents a run of
nodes from some depth down to its end.  What a subtree holds is therefore what each member
represents from that depth on: a running sum per conversation and one more aggregate, at any depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.sources.tables import read_table

PRIME = (1 << 127) - 1
BASE = 0x5DEECE66D1CE4E5B9AF3D2A17C0B3E59
NOTHING = (1, 0)
NODE = ["depth", "key"]
CHUNK_BITS = 13
"""Ids that differ in these last bits only are joined together before they are hashed."""
MOST_HEAD_TURNS = 8
PREFIX = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("key", pa.binary()), ("parent", pa.binary()),
                    ("turn", pa.binary()), ("n_bytes", pa.int64()), ("ends", pa.bool_())])


def joined(first: tuple[int, int], then: tuple[int, int]) -> tuple[int, int]:
    """The fingerprint of two sequences of turns, one after the other."""
    return first[0] * then[0] % PRIME, (first[1] * then[0] + then[1]) % PRIME


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def beginnings(turns: Iterator[tuple]) -> Iterator[tuple]:
    """``conv_id, depth, key, parent, turn, n_bytes, ends`` for each beginning of each rebuilt conversation.

    ``turns`` are ``base, conv_id, head turns, digest, bytes``, ordered by these ids, and a
    conversation begins with a row without a digest.  A base precedes what is built on it.
    """
    for base, family in groupby(turns, itemgetter(0)):
        heads = [(NOTHING, None, 0)]
        for conv, own_turns in groupby(family, itemgetter(1)):
            asked = next(own_turns)[2]
            head = 0 if conv == base else asked
            shared = heads[:head + 1]

            def path() -> Iterator[tuple]:
                yield from shared
                own = NOTHING
                for *_, digest, size in islice(own_turns, head, None):
                    own = joined(own, (BASE, int.from_bytes(digest) % PRIME))
                    step = joined(shared[-1][0], own), digest, size
                    if conv == base and len(heads) <= MOST_HEAD_TURNS:
                        heads.append(step)
                    yield step

            above = None
            for depth, (step, following) in enumerate(pairwise(chain(path(), [None]))):
                key = step[0][1].to_bytes(16)
                yield conv, depth, key, above, step[1], step[2], following is None
                above = key


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batched(beginnings(_rows(batches)), 10_000):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PREFIX, strict=True)], schema=PREFIX)


def rebuilt_prefixes(conversations: DataFrame, family: int, head_turns: Column) -> DataFrame:
    """``conv_id, depth, key, parent, turn, n_bytes, ends``: every prefix of every rebuilt conversation."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("digest"))
    begins = turns.select("conv_id").distinct().select(
        "conv_id", *[F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in turns.columns[1:]])
    order = ["base", "conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "role", "text"]
    rows = turns.unionByName(begins).withColumn("base", F.col("conv_id") - F.pmod("conv_id", F.lit(family)))
    return rows.repartition("base").sortWithinPartitions(*order).select(
        "base", "conv_id", head_turns.cast("int").alias("head"), "digest", F.octet_length("text").cast("long")).mapInArrow(
        _prefixes, "conv_id long, depth long, key binary, parent binary, turn binary, n_bytes long, ends boolean")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over the chunks of ids that follow each other."""
    for (depth, key), chunks in groupby(_rows(batches), itemgetter(0, 1)):
        digest = hashlib.sha256(next(chunks)[2].encode())
        for *_, ids in chunks:
            digest.update(b"," + ids.encode())
        yield pa.record_batch([[depth], pa.array([key], pa.binary()), [digest.hexdigest()]], names=[*NODE, "ends_sha256"])


def prefix_trie(conversations: DataFrame, family: int, head_turns: Column) -> DataFrame:
    """The nodes of the trie of rebuilt conversations.

    ``conversations`` has a row per turn: BIGINT ``conv_id`` and ``turn``, ``role`` and ``text``; other
    columns are ignored.  Conversation ``c`` is rebuilt from the first ``head_turns`` turns of
    conversation ``c - c % family`` (all if it has fewer, none if there is no such) and its own turns
    after as many.  ``head_turns`` is an expression over ``conv_id``, at most ``MOST_HEAD_TURNS``.

    Each distinct beginning is a node, the empty one included: ``conv_id`` is its smallest member,
    ``depth`` its number of turns, ``parent_conv_id`` the smallest member of the node above,
    ``n_convs`` its members, ``n_children`` the nodes right below, ``n_leaves`` those without children
    in its subtree, itself included, ``saved_tokens`` the bytes that its subtree need not read again,
    and ``ends_sha256`` the digest of the ids, ascending, of the conversations that end there.

    Turns are ordered by ``turn``, null first, then by role and text; repeated rows are turns of
    their own.  A null role or text is empty.  Rows without ``conv_id`` are left out.  An empty table
    gives no nodes.
    """
    members = stored(rebuilt_prefixes(conversations, family, head_turns))

    same = F.min("turn").eqNullSafe(F.max("turn")) & F.min("parent").eqNullSafe(F.max("parent"))
    clash = F.raise_error(F.lit("different turns have one fingerprint: choose another BASE")).cast("long")
    nodes = stored(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.when(same, F.count(F.lit(1))).otherwise(clash).alias("n_convs"),
        F.min("parent").alias("parent"), F.min("n_bytes").alias("n_bytes")))
    children = nodes.where("parent is not null").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # what each node's representative stands for, from the node down
    values = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes")}
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = stored(nodes.withColumns({c: F.sum(v).over(below) for c, v in values.items()}))
    whole = nodes.groupBy("conv_id").agg(*[F.min_by(c, "depth").alias(f"all_{c}") for c in values])
    subtrees = members.join(whole, "conv_id").groupBy(*NODE).agg(*[F.sum(f"all_{c}").alias(f"sum_{c}") for c in values])

    ends = members.where("ends").groupBy(*NODE, F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids").mapInArrow(
        _hash_ends, "depth long, key binary, ends_sha256 string")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(above, ["depth", "parent"], "left").join(whole, "conv_id").join(subtrees, NODE).join(ends, NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        *[(F.col(c) + F.col(f"sum_{c}") - F.col(f"all_{c}")).alias(c) for c in values],
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of the stored conversations, branched off in families of five."""
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_HEAD_TURNS + 1)
    return prefix_trie(read_table(spark, tables_dir, "conversations"), 5, head)
