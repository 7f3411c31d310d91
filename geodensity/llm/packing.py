"""Packing documents into training windows of several lengths, without padding.

Windows have one of several context sizes, the tiers, each a power of two.  A
document first fills whole windows of the longest tier.  What is left of it is
routed to the shortest tier that holds it.  Every tier is packed from its longest
piece down, and the gap behind a piece is filled with the longest pieces of shorter
tiers that fit; where none fits, the head of a piece is cut off to fill it exactly.

Each task packs the documents that it reads, so nothing is shuffled.  It holds one
batch of documents and the few pieces that have not filled a window yet.  At its end
it closes the last window by cutting it into shorter ones whose lengths are powers
of two, which need no padding either.

Windows of one length are dealt into steps of equal tokens, so every step of a
training run has the same size and one shape.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geodensity.llm.text import Memo, slices
from geodensity.sources.tables import read_table

TIERS = (256, 512, 1024, 2048)
END = (1).to_bytes(4, "little")
"""The id that ends every document, as in the token bytes: four little-endian bytes an id."""
STEP_TOKENS = 131_072
SCHEMA = ("doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, window long, step_id long, ids binary")


WORDS_AT_ONCE = 500


class WordIds(Memo):
    """The token ids of each word, as bytes.  Words are learned many at a time, as a call costs more than a short word."""

    def __init__(self, vocabulary_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        super().__init__(lambda word: self.encoded([word])[0])

    def encoded(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids, found in one text that has a space before every word."""
        texts = [word.decode("utf-8", "surrogatepass") for word in words]
        found = self.tokenizer.encode(" " + " ".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        token_ends = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 1]
        word_ends = np.cumsum([len(text) + 1 for text in texts])
        upto = [0, *(4 * np.searchsorted(token_ends, word_ends, "right")).tolist()]
        return [ids[start:end] for start, end in pairwise(upto)]

    def learn(self, words: set[bytes]) -> None:
        new = list(words.difference(self))
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new[start:start + WORDS_AT_ONCE]
            self.update(zip(some, self.encoded(some), strict=True))


@lru_cache(maxsize=2)
def _word_ids(vocabulary_json: str) -> WordIds:
    return WordIds(vocabulary_json)


class Packer:
    """Packs pieces ``(length, number, start, document)`` into windows.

    ``number`` is unique, so pieces sort by length and then by arrival.  A document
    is ``(id, its tokens' bytes)``.  Finished rows gather in ``rows``.
    """

    def __init__(self, partition: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> None:
        self.tiers, self.step_tokens = tiers, step_tokens
        self.first_id = partition << 40
        self.windows = self.steps = self.number = 0
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.waiting: list[tuple] = []
        self.rows: list[tuple] = []

    def _wait(self, start: int, length: int, doc: tuple) -> None:
        self.number += 1
        insort(self.waiting, (length, self.number, start, doc))

    def add(self, doc_id: object, ids: bytes) -> None:
        doc, total, longest = (doc_id, ids), len(ids) // 4, self.tiers[-1]
        for start in range(0, total - longest + 1, longest):
            self._write([(longest, 0, start, doc)], longest)
        if total % longest:
            self._wait(total - total % longest, total % longest, doc)

    def _step(self, window: int) -> int:
        """The step that takes the next window of this length."""
        step, room = self.open_steps.get(window, (0, 0))
        if room < window:
            step, room = self.first_id + self.steps, self.step_tokens
            self.steps += 1
        self.open_steps[window] = step, room - window
        return step

    def _write(self, pieces: list[tuple], window: int) -> None:
        step, offset = self._step(window), 0
        for length, _, start, (doc_id, ids) in pieces:
            self.rows.append((doc_id, start, length, len(ids) // 4, self.first_id + self.windows, offset,
                              window, step, ids[4 * start:4 * (start + length)]))
            offset += length
        self.windows += 1

    def _take(self, gap: int) -> tuple:
        """The longest waiting piece that fits into ``gap``, or the head of the shortest one."""
        at = bisect_right(self.waiting, (gap, self.number + 1))
        if at:
            return self.waiting.pop(at - 1)
        length, number, start, doc = self.waiting.pop(0)
        self._wait(start + gap, length - gap, doc)
        return gap, number, start, doc

    def pack(self, last: bool = False) -> None:
        """Fill windows with what waits; pieces too few to fill one go on waiting."""
        while self.waiting:
            pieces = [self.waiting.pop()]
            window = next(t for t in self.tiers if t >= pieces[0][0])
            gap = window - pieces[0][0]
            while gap and self.waiting:
                pieces.append(self._take(gap))
                gap -= pieces[-1][0]
            if not gap:
                self._write(pieces, window)
                continue
            for length, _, start, doc in pieces:
                self._wait(start, length, doc)
            if last:
                self._close(window - gap)
            return

    def _close(self, total: int) -> None:
        """Pack the ``total`` waiting tokens into windows whose lengths are the powers of two in it."""
        for bit in reversed(range(total.bit_length())):
            gap, pieces = total & 1 << bit, []
            while gap:
                pieces.append(self._take(gap))
                gap -= pieces[-1][0]
            if pieces:
                self._write(pieces, 1 << bit)


def pack_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """The pieces of all documents, in windows of 256 to 2048 tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is
    its text's tokens by ``vocabulary_file`` (a ``tokenizers`` JSON file whose
    vocabulary never joins words across white space), then the id 1.  Every token
    lies in exactly one piece.  A null text is empty, so its document is the id 1
    alone; repeated rows are packed each; an empty table gives no rows.

    Returns ``doc_id, start, length`` (the piece's place in its document), ``doc_tokens``,
    ``sequence_id, offset`` (the window and the place there), ``window`` (its length),
    ``step_id`` and ``ids`` (the tokens, four little-endian bytes each).
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = SCHEMA.format(kind=docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(vocabulary.value)
        packer = Packer(TaskContext.get().partitionId())
        kinds = None

        def written() -> Iterator[pa.RecordBatch]:
            columns = zip(*packer.rows, strict=True) if packer.rows else [[]] * 9
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                                         "window", "step_id", "ids"])
            packer.rows.clear()

        for batch in batches:
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 7, pa.binary()]
            ids = batch.column(0).to_pylist()
            for start, texts in slices(batch.column(1), 4_000_000):
                split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
                word_ids.learn(set().union(*split))
                for doc_id, words in zip(ids[start:start + len(texts)], split, strict=True):
                    packer.add(doc_id, b"".join(map(word_ids.__getitem__, words)) + END)
                word_ids.trim()
                packer.pack()
                yield from written()
        if kinds:
            packer.pack(last=True)
            yield from written()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every stored document lies in the packed windows, with a checksum of its tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_id")
