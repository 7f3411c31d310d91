"""The conversation trie, token alignment and page archives against plain Python, over made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geodensity.llm import conversation_trie, token_alignment, web_archives


def head():
    return F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9


def trie_nodes(rows, family=5):
    """The trie by rebuilding every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    rebuilt = {}
    for c, own in turns.items():
        head = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(turns.get(c - c % family, [])[:head] + own[head:])
    members = defaultdict(list)
    for c, path in rebuilt.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((
        min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(own) if len(rebuilt[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items())


def conversations(spark, rows):
    # the further columns have the names of results
    return spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "conv_id long, turn long, role string, text string, depth int, key string")


def test_trie_equals_that_of_rebuilt_conversations(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["Hello", "What?", "été", "", None]))
            for c in range(90) for t in range(rng.randrange(1, 12)) if c % 7]
    rows += rows[:20]  # repeated rows
    rows += [(3, None, "user", "Hello"), (3, None, "user", "Bye"), (None, 1, "user", "Hello"), (20_001, 1, "user", "long " * 30_000)]
    rows += [(c, t, "user", "same") for c in range(9000, 9100) for t in range(3)]
    found = conversation_trie.prefix_trie(conversations(spark, rows), 5, head()).collect()
    assert sorted(map(tuple, found)) == trie_nodes(rows)


def test_trie_of_no_conversations(spark):
    assert conversation_trie.prefix_trie(conversations(spark, []), 5, head()).collect() == []


def test_fingerprints_combine_like_sequences():
    turns = [(conversation_trie.BASE, n) for n in (5, 7, 11, 13)]

    def product(some):
        out = conversation_trie.NOTHING
        for turn in some:
            out = conversation_trie.joined(out, turn)
        return out

    assert all(conversation_trie.joined(product(turns[:k]), product(turns[k:])) == product(turns) for k in range(5))
    assert product(turns[::-1]) != product(turns)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_spans(texts, vocabulary_file, model_file):
    """Both tokenizers' ids with their byte ranges, as their libraries give them; None for texts without."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    tokenizer, model = Tokenizer.from_file(vocabulary_file), SentencePieceProcessor(model_file=model_file)
    tokenizer.encode_special_tokens = True
    assert isinstance(tokenizer.decoder, decoders.ByteLevel)
    _, token = token_alignment.byte_encoding(open(vocabulary_file, encoding="utf-8").read())
    piece = token_alignment.piece_bytes(model)
    for text in texts:
        both = []
        if text:
            for ids, of in ((tokenizer.encode(" " + text, add_special_tokens=False).ids, token), (model.encode(text), piece)):
                spans, at = [], 0
                for i in ids:
                    spans.append((at, at + len(of[i]), i))
                    at += len(of[i])
                both += [spans] * (b"".join(of[i] for i in ids) == (" " + text).encode())
        yield both if len(both) == 2 else None


def alignment_rows(texts, *files):
    rows, links, uses = [], [], Counter()
    for both in token_spans(texts, *files):
        groups, own = [], []
        if both:
            a, b = both
            own = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
            start = 0
            for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
                groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in both))
                start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if both else ""
        rows.append(((len(both[0]), len(both[1])) if both else (0, 0), len(groups), len(own), digest))
        links.append(own)
        uses.update(set(own))
    most = Counter()
    for (a, _), n in uses.items():
        most[a] = max(most[a], n)
    return [(*n, g, k, sum(uses[x] == most[x[0]] for x in own), sum(uses[x] for x in own), digest)
            for (n, g, k, digest), own in zip(rows, links, strict=True)]


def test_alignment_equals_all_overlapping_pairs(spark, vocabularies, monkeypatch):
    rng = random.Random(4)
    words = "alignment tokens été 日本語 under_score 12345 x  (brackets) \n don't <s> <|endoftext|> \U0001f642 ▁ \t a\x00b".split(" ")
    texts = [None, "", " ", "\n\n", "a", "a", "   leading", "x" * 3000, " " * 300 + "b", *words,
             *(" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(40))]
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 500)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, block int, at string")
    found = token_alignment.align_tokens(docs, *vocabularies).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == alignment_rows(texts, *vocabularies)


def test_alignment_of_no_documents(spark, vocabularies):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, payload string, shard int")


PAGES = [(i, f"http://host/{i} é\r\nx: y" if i % 4 else None, html) for i, html in enumerate(
    [None, "", "<p>one</p>", "<p>one</p>", "WARC/1.1\r\n\r\n" * 3, "été" * 40_000, *(f"<p>{i % 9}</p>" * 50 for i in range(60))])]


def archived(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in os.listdir(folder) if name.endswith(".warc.gz")}


def test_archives_give_back_every_page(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "archives")
    web_archives.write_archives(pages(spark, PAGES), folder, shard_bytes=20_000, file_bytes=3000)
    first = {}
    for page, _, html in PAGES:
        first.setdefault(html or "", page)
    want = []
    for page, _, html in PAGES:
        raw, whole = (html or "").encode(), first[html or ""] == page
        want.append((page, "response" if whole else "revisit", None if whole else first[html or ""], len(raw),
                     base64.b32encode(hashlib.sha1(raw).digest()).decode(), raw if whole else None))
    found = web_archives.read_archives(spark, folder).orderBy("page_id").collect()
    assert [(*r[:1], *r[2:6], None if r.payload is None else bytes(r.payload)) for r in found] == want
    assert [r.url for r in found] == [u and u.replace(" ", "%20").replace("\r\n", "%0D%0A") for _, u, _ in PAGES]
    # records are gzip members in the order of their ids, and nothing unfinished is left
    files = archived(folder)
    lines = (line for name in sorted(files) for line in gzip.decompress(files[name]).decode().split("\r\n"))
    ids = [web_archives.page_of(line.partition(" ")[2]) for line in lines if line.startswith("WARC-Record-ID: <urn:page:")]
    assert ids == list(range(len(PAGES)))
    assert len(files) > 3 and not [n for n in os.listdir(folder) if n.startswith("unfinished")]


def test_equal_pages_make_equal_archives(spark, tmp_dir):
    rows = pages(spark, PAGES)
    for name, dealt in (("a", rows.repartition(7)), ("b", rows.coalesce(1))):
        web_archives.write_archives(dealt, os.path.join(tmp_dir, name), shard_bytes=20_000, file_bytes=3000)
    assert archived(os.path.join(tmp_dir, "a")) == archived(os.path.join(tmp_dir, "b"))
    with pytest.raises(FileExistsError):
        web_archives.write_archives(rows, os.path.join(tmp_dir, "a"))


def test_archives_of_odd_tables(spark, tmp_dir):
    web_archives.write_archives(pages(spark, []), os.path.join(tmp_dir, "none"))
    assert web_archives.read_archives(spark, os.path.join(tmp_dir, "none")).collect() == []
    # repeated rows and rows without an id are stored whole
    rows = [(1, "u", "same"), (1, "u", "same"), (2, None, "same"), (None, None, "same")]
    web_archives.write_archives(pages(spark, rows), os.path.join(tmp_dir, "odd"))
    found = web_archives.read_archives(spark, os.path.join(tmp_dir, "odd"), with_payload=False)
    assert sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in found.collect()), key=str) == [
        (0, "response", None), (1, "response", None), (1, "response", None), (2, "revisit", 1)]
