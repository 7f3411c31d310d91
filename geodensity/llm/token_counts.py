"""Token counts of byte-level BPE without building the tokens.

A text is cut into pre-tokens by the vocabulary's split pattern.  Pre-tokens
not counted before are merged together, many thousands at a time: their symbols
lie in one flat array with a parallel array of owners, a ragged array.  In every
round each pre-token merges all occurrences of its own lowest-ranked pair, so
pre-tokens advance in step although each follows its own merge order.  When none
has a mergeable pair left, the surviving symbols of each owner are its tokens.

Merging all occurrences of the lowest-ranked pair at once is what the usual
one-at-a-time merging gives: a merge cannot create a pair of lower rank, since
the vocabulary learnt every pair after the symbols that it joins.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.llm.text import slices
from geodensity.sources.tables import read_table

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
"""The split pattern of byte-level BPE vocabularies."""

INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
"""A space that belongs to a longer run of white space."""

NO_RANK = np.iinfo(np.int32).max
MEMO_LIMIT = 800_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, and the other bytes take
    the letters from code point 256 on.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(256, 512))
    return [chr(b if b in shown else next(other)) for b in range(256)]


def units(text: str) -> list[str]:
    """``text`` cut into strings that the split pattern treats independently.

    A pre-token can hold a space only as its first character, or among other
    white space.  So a text without such runs can be cut before every space,
    which is faster than matching the pattern, and most units recur.
    """
    if "\0" in text or INNER_SPACE.search(text):
        return PRE_TOKEN.findall(text)
    return text.replace(" ", "\0 ").split("\0") if text else []


class Merges:
    """The merge table of a vocabulary file, as arrays that can be searched."""

    def __init__(self, vocabulary_json: str) -> None:
        spec = json.loads(vocabulary_json)
        ids = spec["model"]["vocab"]
        self.byte_ids = np.array([ids[c] for c in _byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        special = sorted((t["content"] for t in spec.get("added_tokens", ())), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.memo: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)

    def count(self, tokens: list[str]) -> np.ndarray:
        """How many tokens each of these pre-tokens becomes."""
        encoded = [t.encode() for t in tokens]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(encoded)), sizes)
        counts = sizes.copy()
        # rank[i]: that of the pair of symbols i and i + 1, if both have one owner
        rank = np.full(len(symbols), NO_RANK, np.int32)
        stale = np.ones(len(symbols), bool)
        while len(symbols) > 1:
            joined = np.append(owner[1:] == owner[:-1], False)
            rank[stale] = NO_RANK
            at = np.flatnonzero(stale & joined)
            rank[at] = self.rank(symbols[at], symbols[at + 1])
            first = np.flatnonzero(np.append(True, ~joined[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            # pre-tokens without a mergeable pair are done
            going = lowest != NO_RANK
            symbols, owner, rank = symbols[going], owner[going], rank[going]
            hit = rank == lowest[going]
            at = np.flatnonzero(hit)
            # in a run such as "aaaa" the pairs overlap: every second one merges, from the left
            if (hit[1:] & hit[:-1]).any():
                start = np.append(True, np.diff(at) > 1)
                run = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
                hit[at[(np.arange(len(at)) - run) % 2 == 1]] = False
                at = np.flatnonzero(hit)
            symbols[at] = self.made[rank[at]]
            counts -= np.bincount(owner[at], minlength=len(counts))
            stale = hit.copy()
            stale[at[at > 0] - 1] = True
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            # the symbol before a merged pair may itself have been merged away: then the one before it is stale
            gone = at[at > 1] - 1
            stale[gone[~stays[gone]] - 1] = True
            symbols, owner, rank, stale = symbols[stays], owner[stays], rank[stays], stale[stays]
        return counts

    def count_texts(self, texts: list[str]) -> list[int]:
        cut, extra = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            extra.append(len(parts) - 1)
            cut.append(units(text) if len(parts) == 1 else [u for part in parts for u in units(part)])
        if len(self.memo) > MEMO_LIMIT:
            self.memo.clear()
        new = list(set().union(*cut).difference(self.memo))
        if new:
            tokens = list(map(PRE_TOKEN.findall, new))
            flat = [t for ts in tokens for t in ts]
            ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(new)))
            total = np.append(0, np.cumsum(self.count(flat)))[np.append(0, ends)]
            self.memo.update(zip(new, np.diff(total).tolist(), strict=True))
        return [n + sum(map(self.memo.__getitem__, us)) for us, n in zip(cut, extra, strict=True)]


@lru_cache(maxsize=2)
def merges(vocabulary_json: str) -> Merges:
    return Merges(vocabulary_json)


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` of every row of ``docs``, over whole texts.

    ``vocabulary_file`` is a byte-level BPE vocabulary in the JSON form of the
    ``tokenizers`` library, read once here and sent to the tasks.  Counts equal
    that library's without added tokens; a special token's string inside a text
    counts as that one token.  A null text counts as empty, with 0 tokens.
    Repeated rows each give a row, an empty table gives no rows, and other
    columns are ignored.  The plan is one pass without a shuffle.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merges(vocabulary.value)
        for batch in batches:
            counts = [n for _, texts in slices(batch.column(2)) for n in table.count_texts(texts)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                  names=[id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, context: int = 512) -> DataFrame:
    """Each stored document's size in bytes and tokens, and whether it exceeds ``context`` tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
