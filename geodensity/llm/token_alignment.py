"""Which tokens of two vocabularies cover the same bytes of a text.

Two tokenizers cut the same bytes differently.  Where a token of each ends, the text falls
into groups; within a group, tokens that overlap are linked.  Counted over a corpus, the
links tell which token of one vocabulary stands for which of the other, as is needed to
move embeddings or soft labels between models.

**Windows.** Both tokenizers first read the whole text.  Wherever both have ended a token and
both begin the next one with a space, the text is cut.  The windows between cuts are about
a word long and recur, so each distinct pair of id tuples is aligned once and remembered.

**Counts.** Documents are handled in blocks.  A block lists its distinct pairs of ids once,
with the number of its documents that hold each.  These lists are added up over the corpus,
the totals go back to the blocks that asked for them, and each block adds them up for its
documents.  So what is shuffled grows with the distinct pairs of a block, not with its links.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from geodensity.functions.lineage import stored
from geodensity.llm.text import Memo, slices
from geodensity.llm.token_counts import PRE_TOKEN, _byte_letters
from geodensity.sources.tables import read_table

BLOCK_CHARS = 10_000_000
MEMO_WINDOWS = 400_000

BETWEEN, AFTER, FIRST_ID = 1, 10, 0xE000
"""Code points that end a window's first ids and its second ones, and the one that stands for id 0."""


def byte_encoding(vocabulary_json: str) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The byte-level BPE of a vocabulary in the JSON form, and the bytes of its tokens.

    Special tokens' strings inside a text are plain text.
    """
    model = json.loads(vocabulary_json)["model"]
    code = {letter: byte for byte, letter in enumerate(_byte_letters())}
    ids = {bytes(code[c] for c in token): i for token, i in model["vocab"].items() if all(c in code for c in token)}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    made = [model["vocab"][a + b] for a, b in pairs]
    if made != sorted(made) or not model["vocab"].keys() >= code.keys():
        raise ValueError("the vocabulary needs all bytes, and ids in the order of its merges")
    parts = set(made) | {i for token, i in ids.items() if len(token) == 1}
    ranks = {token: i for token, i in ids.items() if i in parts}
    return (tiktoken.Encoding("byte level", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={}),
            {i: token for token, i in ranks.items()})


def piece_bytes(model: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes that each piece of a model stands for."""
    return {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
            model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())}


def lettered(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> list[str]:
    """Stretches of two id sequences as strings of one letter an id: those of ``a``, BETWEEN and those of ``b``.

    ``first_a`` and ``first_b`` tell which ids begin a stretch.
    """
    of_a, of_b = np.cumsum(first_a) - 1, np.cumsum(first_b) - 1
    upto_a, upto_b = np.cumsum(np.bincount(of_a)), np.cumsum(np.bincount(of_b))
    marks = np.arange(len(upto_a)) * 2
    before_b = np.append(0, upto_b[:-1])
    letters = np.full(len(a) + len(b) + 2 * len(marks), AFTER, np.uint32)
    letters[np.arange(len(a)) + (marks + before_b)[of_a]] = a + FIRST_ID
    letters[np.arange(len(b)) + (marks + upto_a + 1)[of_b]] = b + FIRST_ID
    letters[marks + upto_a + before_b] = BETWEEN
    return letters.tobytes().decode("utf-32-le").split(chr(AFTER))[:-1]


def group_text(group: str) -> str:
    return "|".join([",".join([str(ord(c) - FIRST_ID) for c in side]) for side in group.split(chr(BETWEEN))])


class Windows(dict):
    """The number of each distinct window; its alignment lies under that number.

    ``size_a`` and ``size_b`` are the bytes of each id.  A link of ids ``a`` and ``b`` is kept as
    ``a * len(size_b) + b``.
    """

    def __init__(self, size_a: np.ndarray, size_b: np.ndarray) -> None:
        super().__init__()
        self.sizes = size_a, size_b
        self.texts: list[str] = []
        self.n_groups, self.ends, self.links = array("q"), array("q", [0]), array("q")
        self.groups = Memo(group_text)

    def learn(self, windows: list[str]) -> None:
        """Aligns new windows, all together."""
        letters = np.frombuffer(chr(AFTER).join([*windows, ""]).encode("utf-32-le"), np.uint32)
        window, second = np.cumsum(letters == AFTER), np.cumsum(letters == BETWEEN)
        is_id = letters >= FIRST_ID
        in_a, in_b = is_id & (second == window), is_id & (second > window)
        a, b = (letters[x].astype(np.int64) - FIRST_ID for x in (in_a, in_b))
        window = window[in_a]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b), strict=True)]
        ended = np.zeros((2, ends[0][-1] + 1), bool)
        ended[0, ends[0]] = ended[1, ends[1]] = ended[:, 0] = True
        first = [(ended[0] & ended[1])[np.append(0, end[:-1])] for end in ends]
        texts = list(map(self.groups.__getitem__, lettered(a, b, *first)))
        n_groups = np.bincount(window[first[0]], minlength=len(windows))
        upto = [0, *np.cumsum(n_groups).tolist()]
        # between one end and the next, of whichever kind, lies the overlap of one pair
        at = np.flatnonzero(ended[0] | ended[1])[1:]
        i, j = ((np.cumsum(e) - e)[at] - 1 for e in ended)
        n_links = np.bincount(window[i], minlength=len(windows))
        self.update(zip(windows, range(len(self.texts), len(self.texts) + len(windows)), strict=True))
        self.texts += [";".join(texts[start:end]) for start, end in pairwise(upto)]
        self.n_groups.frombytes(n_groups.tobytes())
        self.ends.frombytes((np.cumsum(n_links) + self.ends[-1]).tobytes())
        self.links.frombytes((a[i] * len(self.sizes[1]) + b[j]).tobytes())


class Aligner:
    """Aligns texts between a byte-level vocabulary and a piece model."""

    def __init__(self, vocabulary_json: str, piece_model: bytes) -> None:
        self.encoding, bytes_a = byte_encoding(vocabulary_json)
        self.model = SentencePieceProcessor(model_proto=piece_model)
        bytes_b = piece_bytes(self.model)
        both = [[of.get(i, b"") for i in range(max(of) + 1)] for of in (bytes_a, bytes_b)]
        self.pieces = both[1]
        self.sizes = [np.fromiter(map(len, of), np.int64, len(of)) for of in both]
        self.spaced = [np.fromiter((t[:1] == b" " for t in of), bool, len(of)) for of in both]
        self.windows = Windows(*self.sizes)

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts both vocabularies give back byte for byte, and both their ids of these."""
        good, a, b = np.zeros(len(texts), bool), [], []
        full = [i for i, t in enumerate(texts) if t]
        for i, pieces in zip(full, self.model.encode([texts[i] for i in full], num_threads=1), strict=True):
            text = " " + texts[i]
            # a vocabulary with all bytes gives back any text, pieces may not
            if b"".join(map(self.pieces.__getitem__, pieces)) == text.encode():
                good[i] = True
                a.append(self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64))
                b.append(np.array(pieces, np.int64))
        return good, a, b

    def cut(self, a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The windows of two id sequences over the same bytes, and which of ``a`` begin one."""
        starts = [np.cumsum(size[ids]) - size[ids] for size, ids in zip(self.sizes, (a, b), strict=True)]
        shared = np.zeros((2, int(starts[0][-1]) + int(self.sizes[0][a[-1]])), bool)
        for row, start, spaced, ids in zip(shared, starts, self.spaced, (a, b), strict=True):
            row[start[spaced[ids]]] = True
        first = [(shared[0] & shared[1])[start] for start in starts]
        return lettered(a, b, *first), first[0]

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Counts and groups of each text, and each text's distinct pairs with their numbers of links."""
        good, a, b = self.tokens(texts)
        out = {c: np.zeros(len(texts), np.int64) for c in ("n_a", "n_b", "n_groups", "n_links", "distinct")}
        out |= {"groups": [""] * len(texts), "pair": np.zeros(0, np.int64), "times": np.zeros(0, np.int32)}
        if not good.any():
            return out
        if len(self.windows) > MEMO_WINDOWS:
            self.windows = Windows(*self.sizes)
        memo, n_pairs = self.windows, len(self.sizes[0]) * len(self.sizes[1])
        cut, first = self.cut(np.concatenate(a), np.concatenate(b))
        if new := list(set(cut).difference(memo)):
            memo.learn(new)
        numbers = np.fromiter(map(memo.__getitem__, cut), np.int64, len(cut))
        n_a = np.fromiter(map(len, a), np.int64, len(a))
        # every text begins a window, as both vocabularies see a space there
        begins = (np.cumsum(first) - 1)[np.cumsum(n_a) - n_a]
        ends = np.array(memo.ends)
        sizes = np.diff(ends)[numbers]
        upto = np.cumsum(sizes)
        links = np.array(memo.links)[np.arange(upto[-1]) + np.repeat(ends[numbers] - upto + sizes, sizes)]
        n_links = np.add.reduceat(sizes, begins)
        text = np.repeat(np.arange(len(a)), n_links)
        keys, times = np.unique(text * n_pairs + links, return_counts=True)
        out["n_a"][good], out["n_b"][good] = n_a, np.fromiter(map(len, b), np.int64, len(b))
        out["n_groups"][good] = np.add.reduceat(np.array(memo.n_groups)[numbers], begins)
        out["n_links"][good] = n_links
        out["distinct"][good] = np.bincount(keys // n_pairs, minlength=len(a))
        out["pair"], out["times"] = keys % n_pairs, times.astype(np.int32)
        numbers, bounds = numbers.tolist(), [*begins.tolist(), len(numbers)]
        for i, start, end in zip(np.flatnonzero(good).tolist(), bounds, bounds[1:]):
            groups = ";".join(map(memo.texts.__getitem__, numbers[start:end]))
            out["groups"][i] = hashlib.sha256(groups.encode()).hexdigest()
        return out


@lru_cache(maxsize=1)
def aligner(vocabulary_json: str, piece_model: bytes) -> Aligner:
    return Aligner(vocabulary_json, piece_model)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _block(number: int, ids: list[pa.Array], parts: list[dict]) -> Iterator[pa.RecordBatch]:
    """A block's documents, and then a row with its distinct pairs and the number of documents of each."""
    joined = {c: np.concatenate([p[c] for p in parts]) for c in (*COUNTS, "distinct", "pair", "times")}
    pairs, at = np.unique(joined["pair"], return_inverse=True)
    n, ids = len(joined["n_a"]), pa.concat_arrays(ids)
    rows = {"block": pa.array(np.full(n, number)), "doc_id": ids, **{c: pa.array(joined[c]) for c in COUNTS},
            "groups_sha256": pa.array([g for p in parts for g in p["groups"]]),
            "at": _lists(at.astype(np.int32), joined["distinct"]), "times": _lists(joined["times"], joined["distinct"]),
            "pairs": pa.nulls(n, pa.list_(pa.int64()))}
    yield pa.record_batch(rows)
    uses = np.bincount(at, minlength=len(pairs)).astype(np.int32)
    own = {"block": pa.array([number]), "times": _lists(uses, [len(pairs)]), "pairs": _lists(pairs, [len(pairs)])}
    yield pa.record_batch({c: own.get(c, pa.nulls(1, v.type)) for c, v in rows.items()})


def _add_up(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """A block's documents with the corpus-wide counts of their links."""
    n, best = np.zeros((2, totals.num_rows), np.int64)
    place = totals.column("at").to_numpy()
    n[place], best[place] = totals.column("n").to_numpy(), totals.column("best").to_numpy()
    at, times = (docs.column(c).combine_chunks() for c in ("at", "times"))
    ends = np.append(0, np.cumsum(at.value_lengths().to_numpy()))
    at, times = at.flatten().to_numpy(), times.flatten().to_numpy()
    sums = {c: np.diff(np.append(0, np.cumsum(of[at] * times))[ends]) for c, of in (("n_best", best), ("count_sum", n))}
    return pa.table({**{c: docs.column(c) for c in ("doc_id", *COUNTS)}, **sums, "groups_sha256": docs.column("groups_sha256")})


def align_tokens(docs: DataFrame, vocabulary_file: str, piece_model_file: str) -> DataFrame:
    """How the tokens of two vocabularies cover each text of ``docs``.

    ``vocabulary_file`` is a byte-level BPE vocabulary in JSON form (A) and ``piece_model_file``
    a piece model that puts a space before each text (B); A reads the text with that space too.
    Returns ``doc_id``; ``n_a, n_b``, the tokens; ``n_groups``, the stretches between places where
    tokens of both end; ``n_links``, the pairs of tokens that overlap; ``n_best``, the links whose
    ids are linked in as many documents as any pair with the same A id; ``count_sum``, the number
    of documents that link the same ids, summed over the links; and ``groups_sha256``, the digest
    of the groups' ids, written like ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either vocabulary does not give back byte for byte,
    has zeros and an empty digest.  ``docs`` needs a BIGINT ``doc_id`` and ``text``; other
    columns are ignored.  Repeated rows each give a row and count as documents of their own; an
    empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        models = context.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, number = aligner(*models.value), TaskContext.get().partitionId() << 32
        ids, parts, chars = [], [], 0
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                ids.append(batch.column(0).slice(start, len(texts)))
                parts.append(of.align(texts))
                chars += sum(map(len, texts))
                if chars > BLOCK_CHARS:
                    yield from _block(number, ids, parts)
                    number, ids, parts, chars = number + 1, [], [], 0
        if ids:
            yield from _block(number, ids, parts)

    numbers = "n_a long, n_b long, n_groups long, n_links long"
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"block long, doc_id long, {numbers}, groups_sha256 string, at array<int>, times array<int>, pairs array<long>"))
    asked = rows.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.times").alias("uses"))
    totals = asked.groupBy("pair").agg(F.sum("uses").alias("n"))
    # an A id has at most as many partners as B has ids
    of_a = Window.partitionBy(F.expr(f"pair div {SentencePieceProcessor(model_file=piece_model_file).get_piece_size()}"))
    totals = stored(totals.withColumn("best", (F.col("n") == F.max("n").over(of_a)).cast("int")))
    answers = asked.join(totals, "pair").select(F.col("block").alias("asked_by"), "at", "n", "best")
    return rows.where("pairs is null").drop("pairs").groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        _add_up, f"doc_id long, {numbers}, n_best long, count_sum long, groups_sha256 string")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each stored document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
