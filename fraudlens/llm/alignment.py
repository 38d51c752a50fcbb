"""Alignment of two tokenizers' tokens on the bytes of a text.

Offsets where tokens of both tokenizers end cut a text into groups. What a stretch of text
contributes is a fragment: an open head up to the first such cut, the closed groups between the
first and the last cut, and an open tail. Fragments of neighbouring stretches compose, in any
bracketing, to the fragment of both. So a very long document is read in ranges by many tasks and
put together as a tree, and a short one is the composition of its words, each aligned once.

How many documents hold a linked pair of ids is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fraudlens.llm.common import cut_lineage
from fraudlens.llm.pieces import shared_model

#: Characters of a range; longer documents are read by several tasks.
RANGE = 1 << 17
#: Fragments that one task composes.
FAN_IN = 8
#: Documents that are aligned at a time.
ROWS = 256
#: Distinct links of the documents that look up their counts together.
BLOCK_LINKS = 2_000_000

# How byte-level BPE vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after a solid character begins a new word; no token of either tokenizer reaches over that place.
# The separators from U+001C to U+001F are no white space to the first tokenizer.
_WORD_START = re.compile(r"(?<=[\S\x1C-\x1F]) (?=.)", re.DOTALL)
# Places that the first tokenizer never joins across, for texts without spaces: letters before a mark or a space.
_LETTERS_END = re.compile(r"(?<=[A-Za-zа-яぁ-ゖ一-龥])(?=[ \n.,:;!?、。])")
_LONG_SPACE = re.compile(r"\s{100000}")

COLUMNS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<int>, times array<int>")


class Tokens(NamedTuple):
    """Ids and the offsets of their ends."""

    ids: np.ndarray
    ends: np.ndarray

    def slice(self, low: int, high: int) -> Tokens:
        """Tokens that end after `low` and not after `high`."""
        at = slice(*np.searchsorted(self.ends, [low, high], "right"))
        return Tokens(self.ids[at], self.ends[at])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))


class Groups(NamedTuple):
    """Closed groups in a row: their tokens in the order of writing, their number, and all links."""

    written: np.ndarray
    n_a: int
    n_groups: int
    links: np.ndarray

    def then(self, other: Groups) -> Groups:
        return Groups(np.concatenate([self.written, other.written]), self.n_a + other.n_a, self.n_groups + other.n_groups,
                      np.concatenate([self.links, other.links]))


class Fragment(NamedTuple):
    """A stretch of text: tokens (a, b) up to its first cut, groups up to its last, tokens after it.

    Without a cut, `closed` is None and all tokens are in the head.
    """

    head: tuple[Tokens, Tokens]
    closed: Groups | None
    tail: tuple[Tokens, Tokens]


class TokenizerPair:
    """A byte-level BPE vocabulary (a) and a SentencePiece model (b) with the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        self.byte_level = byte_level
        with open(byte_level, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        if any(model["vocab"][token] != 256 + rank for rank, token in enumerate(merged)):
            raise ValueError("needs a byte-level vocabulary whose ids follow the order of its merges")
        # Such vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        ranks = {bytes(map(byte.get, t)): i for t, i in model["vocab"].items() if i < 256 + len(merged)}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        self.bytes_a = sorted(ranks, key=ranks.get)
        names = [self.b.id_to_piece(i) for i in range(self.b.piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.lengths_a, self.lengths_b = (np.array([*map(len, t)]) for t in (self.bytes_a, self.bytes_b))
        if len(self.bytes_a) * len(self.bytes_b) >= 2**31:
            raise ValueError("the vocabularies are too large to number pairs of their ids with an int")
        # A token is written with what follows it: inside a group and at the end of its tokenizer's part.
        self.names = np.array([f"{i}{mark}" for ids, end in ((self.bytes_a, "|"), (self.bytes_b, ";"))
                               for i in range(len(ids)) for mark in (",", end)], object)

    def tokens_a(self, text: str, start: int = 0) -> Tokens | None:
        """Tokens of a stretch that begins at byte `start`; None if their bytes are not the text's."""
        return _placed(self._encode_a(text), self.bytes_a, self.lengths_a, text, start)

    def _encode_a(self, text: str) -> list[int]:
        if not _LONG_SPACE.search(text):
            return self.a.encode_ordinary(text)
        # The faster library's pattern search runs out of stack here.
        tokenizer = Tokenizer.from_file(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids

    def tokens_b(self, text: str, start: int = 0) -> Tokens | None:
        """As tokens_a; the stretch begins with a space, which the model adds by itself."""
        return _placed(self.b.encode(text[1:]), self.bytes_b, self.lengths_b, text, start)

    def groups(self, a: Tokens, b: Tokens) -> Groups:
        """Groups of tokens that begin together and end together."""
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        of_a, of_b = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
        in_a, in_b = np.bincount(of_a, minlength=len(cuts)), np.bincount(of_b, minlength=len(cuts))
        written = np.empty(len(a.ids) + len(b.ids), np.int32)
        written[np.arange(len(a.ids)) + (np.cumsum(in_b) - in_b)[of_a]] = 2 * a.ids + (cuts[of_a] == a.ends)
        written[np.arange(len(b.ids)) + np.cumsum(in_a)[of_b]] = 2 * (b.ids + len(self.bytes_a)) + (cuts[of_b] == b.ends)
        # A token meets all tokens of the other side from the first that ends after its start to the first that ends with or after it.
        first = np.searchsorted(b.ends, np.concatenate([[-1], a.ends[:-1]])[:len(a.ends)], "right")
        met = np.searchsorted(b.ends, a.ends) - first + 1
        left = np.repeat(np.arange(len(met)), met)
        right = np.arange(len(left)) - np.repeat(np.cumsum(met) - met - first, met)
        return Groups(written, len(a.ids), len(cuts), (a.ids[left] * len(self.bytes_b) + b.ids[right]).astype(np.int32))

    def fragment(self, a: Tokens, b: Tokens) -> Fragment:
        """Cuts tokens of one stretch wherever both tokenizers have an end."""
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        if not len(cuts):
            return Fragment((a, b), None, (a.slice(-1, -1), b.slice(-1, -1)))
        bounds = [(-1, cuts[0]), (cuts[0], cuts[-1]), (cuts[-1], np.iinfo(np.int64).max)]
        head, inner, tail = [(a.slice(*x), b.slice(*x)) for x in bounds]
        return Fragment(head, self.groups(*inner), tail)

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        begun = left.head if left.closed is None else left.tail
        middle = self.fragment(*(x.then(y) for x, y in zip(begun, right.head)))
        head, closed, tail = middle
        if left.closed is not None:
            head, closed = left.head, left.closed
            if middle.closed is None:
                tail = middle.head
            else:
                closed = closed.then(self.groups(*middle.head)).then(middle.closed)
        if right.closed is not None:
            closed, tail = closed.then(right.closed), right.tail
        return Fragment(head, closed, tail)

    def whole(self, text: Fragment) -> Groups:
        """The groups of a complete text, which begins and ends with a cut."""
        return self.groups(*text.head).then(text.closed)

    def row(self, groups: Groups | None) -> tuple:
        """Counts, digest and distinct links of a text's groups; zeros for a text without tokens."""
        if groups is None or not groups.n_a:
            return 0, 0, 0, 0, "", [], []
        text = "".join(self.names[groups.written].tolist())[:-1]
        return (groups.n_a, len(groups.written) - groups.n_a, groups.n_groups, len(groups.links), hashlib.sha256(text.encode()).hexdigest(),
                *np.unique(groups.links, return_counts=True))

    def rows(self, texts: list[str | None]) -> list[tuple]:
        """`row` of each text. All are aligned at once, one after the other, as every text ends with a cut."""
        out = [self.row(None)] * len(texts)
        found = [(i, self.tokens_a(" " + t), self.tokens_b(" " + t)) for i, t in enumerate(texts) if t]
        found = [(i, a, b) for i, a, b in found if a is not None and b is not None]
        if not found:
            return out
        starts = np.cumsum([0, *(a.ends[-1] for _, a, _ in found)])
        a, b = (Tokens(np.concatenate([f[side].ids for f in found]), np.concatenate([f[side].ends + s for f, s in zip(found, starts)])) for side in (1, 2))
        groups = self.groups(a, b)
        cuts = np.searchsorted(np.intersect1d(a.ends, b.ends, assume_unique=True), starts, "right")
        at = at_link = 0
        for (i, a, b), n_groups in zip(found, np.diff(cuts).tolist()):
            tokens = len(a.ids) + len(b.ids)
            links = tokens - n_groups  # each token but the first pair's second adds one link to its group
            out[i] = self.row(Groups(groups.written[at:at + tokens], len(a.ids), n_groups, groups.links[at_link:at_link + links]))
            at, at_link = at + tokens, at_link + links
        return out


def _placed(ids: list[int], table: list[bytes], lengths: np.ndarray, text: str, start: int) -> Tokens | None:
    if b"".join(map(table.__getitem__, ids)) != text.encode():
        return None
    numbers = np.array(ids, np.int64)
    return Tokens(numbers, start + np.cumsum(lengths[numbers]))


@lru_cache(maxsize=1)
def load_pair(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(SparkFiles.get(byte_level), SparkFiles.get(pieces))


def _batch(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    *plain, pairs, times = zip(*rows)
    lists = [pa.array(v, pa.list_(pa.int32())) for v in (pairs, times)]
    kinds = [pa.int64()] * 4 + [pa.string()]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    return pa.RecordBatch.from_arrays([ids, *(pa.array(v, k) for v, k in zip(plain, kinds)), *lists], names)


def ranges(text: str, size: int) -> Iterator[tuple[str, int, str, int]]:
    """Cuts a text, with a space before it, into stretches for each tokenizer: (for a, its byte offset, for b, its byte offset).

    Both are cut before the same word if one begins near the end of the range. Otherwise the first tokenizer is
    cut after letters, and the second goes on to the next word, however far away it is.
    """
    text = " " + text
    from_a = from_b = byte_a = byte_b = 0
    for target in range(size, len(text) + size, size):
        near = _WORD_START.search(text, max(target, from_a, from_b), target + size // 2)
        if near:
            to_a = to_b = near.start()
        else:
            mark, word = _LETTERS_END.search(text, max(target, from_a)), _WORD_START.search(text, max(target, from_b))
            to_a, to_b = mark.start() if mark else len(text), word.start() if word else len(text)
        part_a, part_b = text[from_a:to_a], text[from_b:to_b]
        yield part_a, byte_a, part_b, byte_b
        byte_a, byte_b = byte_a + len(part_a.encode()), byte_b + len(part_b.encode())
        from_a, from_b = to_a, to_b


def _long_documents(documents: DataFrame, names: tuple[str, str], size: int, longest: int) -> DataFrame:
    """Rows of documents that several tasks read; equal rows are read once and repeated at the end."""
    texts = documents.groupBy("doc_id", "text").agg(F.count("*").cast("int").alias("copies"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for part, stretch in enumerate(ranges(row.text, size)):
                    yield pd.DataFrame([(row.key, row.doc_id, row.copies, part, *stretch)],
                                       columns=["key", "doc_id", "copies", "part", "text_a", "byte_a", "text_b", "byte_b"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = load_pair(*names)
        for batch in batches:
            rows = [(pair.tokens_a(r.text_a, r.byte_a), pair.tokens_b(r.text_b, r.byte_b)) for r in batch.itertuples()]
            yield batch[["key", "doc_id", "copies", "part"]].assign(
                fragment=[pickle.dumps(None if a is None or b is None else pair.fragment(a, b)) for a, b in rows])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        pair = load_pair(*names)
        parts = [pickle.loads(f) for f in rows.sort_values("part")["fragment"]]
        merged = None if None in parts else reduce(pair.compose, parts)
        return rows.head(1).assign(part=rows["part"].iloc[0] // FAN_IN, fragment=[pickle.dumps(merged)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(*names)
        for batch in batches:
            found = [pickle.loads(f.as_py()) for f in batch.column("fragment")]
            if found:
                yield _batch(batch.column("doc_id"), [pair.row(f and pair.whole(f)) for f in found])

    ids = "key long, doc_id long, copies int, part long"
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    stretches = keyed.mapInPandas(cut, f"{ids}, text_a string, byte_a long, text_b string, byte_b long").repartition("key", "part")
    fragments = stretches.mapInPandas(read, f"{ids}, fragment binary")
    parts = longest // size + 2
    while parts > 1:
        fragments = fragments.groupBy("key", F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, f"{ids}, fragment binary")
        parts = -(-parts // FAN_IN)
    every = fragments.select("doc_id", "fragment", F.explode(F.sequence(F.lit(1), "copies")))
    return every.select("doc_id", "fragment").mapInArrow(finish, COLUMNS)


def align_documents(documents: DataFrame, byte_level: str, pieces: str, size: int = RANGE) -> DataFrame:
    """Token groups and links of every row of `documents` (doc_id, text), as COLUMNS says.

    `pairs` numbers the distinct linked id pairs (a * size of vocabulary b + b), `times` says how often each
    occurs. A null or empty text, and one that a tokenizer doesn't give back, has zeros and no pairs. Repeated
    rows give a row each, null ids are kept, and other columns are left out.
    """
    spark = documents.sparkSession
    names = shared_model(spark, byte_level), shared_model(spark, pieces)
    texts = documents.select("doc_id", "text")
    length = F.coalesce(F.length("text"), F.lit(0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(*names)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield _batch(part.column("doc_id"), pair.rows(part.column("text").to_pylist()))

    short = texts.where(length <= size).mapInArrow(read, COLUMNS)
    longest = texts.agg(F.max(length)).first()[0] or 0
    return short if longest <= size else short.unionByName(_long_documents(texts.where(length > size), names, size, longest))


def link_counts(documents: DataFrame, byte_level: str, pieces: str, size: int = RANGE) -> DataFrame:
    """Adds to the rows of align_documents how common their links are: `n_best` and `count_sum`, without `pairs` and `times`.

    The count of a pair is the number of documents that hold it linked. `n_best` are the links whose count is the
    highest of their first id, ties included; `count_sum` adds up the counts of all links. Documents look up counts
    in blocks, for which each pair is fetched once, so a pair that all documents hold is no hot key.
    """
    aligned = cut_lineage(align_documents(documents, byte_level, pieces, size))
    vocabulary = SentencePieceProcessor(model_file=pieces).piece_size()
    distinct = aligned.agg(F.sum(F.size("pairs"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "groups_sha256"), F.lit(distinct // BLOCK_LINKS + aligned.sparkSession.sparkContext.defaultParallelism))
    rows = aligned.withColumn("block", block)
    held = rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("documents"))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents"))
    first = F.floor(F.col("pair") / vocabulary)
    highest = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("highest"))
    rated = counts.withColumn("first", first).join(highest, "first").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    wanted = held.select(F.col("block").alias("wanted_by"), "pair").join(rated, "pair")

    def look_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, times = (texts.column(c).combine_chunks().flatten().to_numpy() for c in ("pairs", "times"))
        at = np.searchsorted(known.column("pair").to_numpy(), pairs)
        ends = np.cumsum(texts.column("pairs").combine_chunks().value_lengths().to_numpy())
        out = texts.drop_columns(["block", "pairs", "times"])
        for name, column in (("n_best", "best"), ("count_sum", "documents")):
            sums = np.concatenate([[0], np.cumsum(times * known.column(column).to_numpy()[at].astype(np.int64))])
            out = out.append_column(name, pa.array(np.diff(sums[ends], prepend=0)))
        return out

    schema = COLUMNS.partition(", pairs")[0] + ", n_best long, count_sum long"
    return rows.groupBy("block").cogroup(wanted.groupBy("wanted_by")).applyInArrow(look_up, schema)
