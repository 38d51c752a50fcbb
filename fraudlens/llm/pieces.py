"""SentencePiece BPE encoding by backtracking, and decoding.

The usual way to encode merges neighbouring pieces in the order of their scores. The same
result is reached from the left: take the longest piece that matches (an Aho-Corasick automaton
finds it), and accept it after the last piece only if merging the two pieces' text anew gives
these two pieces; otherwise try the next shorter one. If none is left, step back one piece and
mark the position in a bitfield, so that it is never tried again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: Encodings of words that a worker gathers before it lets those go that it has not used since the last time.
REMEMBERED = 150_000
#: Encoded documents that leave a task together.
ROWS_OUT = 256
#: A word with the spaces before it; no piece goes beyond one.
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: First of 256 private characters that stand for bytes while text is put together.
BYTE_CHARS = 0x10F000
_BYTE_RUN = re.compile(f"[{chr(BYTE_CHARS)}-{chr(BYTE_CHARS + 255)}]+")
_BYTE_TEXT = re.compile("<0x([0-9A-F]{2})>")


class PieceModel:
    """Vocabulary of a BPE model with byte fallback, identity normalisation and a leading space."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        if rules.name != "identity" or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not proto.trainer_spec.byte_fallback:
            raise ValueError("needs a BPE model with identity normalisation, a dummy prefix and byte fallback")
        self.end_id = next(i for i, p in enumerate(proto.pieces) if p.piece == "</s>")
        self.texts = [p.piece for p in proto.pieces]
        self.bytes = {int(_BYTE_TEXT.fullmatch(p.piece)[1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if any(SPACE in t.lstrip(SPACE) for t in self.ids):
            raise ValueError("pieces must not hold a space after another character")
        self.matcher = ahocorasick.Automaton()
        for text in self.ids:
            self.matcher.add_word(text, len(text))
        self.matcher.make_automaton()
        #: Longest piece that a piece begins with, other than itself.
        self._shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), "") for t in self.ids}
        known = re.escape("".join(t for t in self.ids if len(t) == 1))
        self._known = re.compile(f"([^{known}]+)")
        self._numbers = [*map(str, range(len(self.texts)))]
        # Bytes are decoded by way of characters that no piece holds.
        self._shown = [chr(BYTE_CHARS + self.byte_of[i]) if i in self.byte_of else "" if i <= self.end_id else t for i, t in enumerate(self.texts)]
        self._words = _Words(self.encode_word)
        self._pairs: dict[tuple[str, str], bool] = {}
        self._edges: dict[int, dict[str, list[tuple[str, float]]]] = {0: {}, -1: {}}

    def merge(self, text: str, but: str = "") -> list[str]:
        """Pieces of a text by merging the best scored neighbours again and again, leftmost first; never into `but`."""
        parts: list[str | None] = [*text]
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        heap: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (score := self.scores.get(both := parts[i] + parts[after[i]])) is not None and both != but:
                heappush(heap, (-score, i, both))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, both = heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone] = both, None
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """Pieces that stand at one side (0 left, -1 right) of a piece's text while it is merged, the last first.

        Each comes with the score of the merge that ends it; nothing ends the piece itself.
        """
        known = self._edges[side].get(piece)
        if known is None:
            known = [(piece, -inf)]
            if len(piece) > 1:
                halves = self.merge(piece, but=piece)
                (inner, _), *rest = self._edge(halves[side], side)
                # A merge cannot come before the one that made its part, whatever their scores.
                known += [(inner, self.scores[piece]), *((p, max(s, self.scores[piece])) for p, s in rest)]
            self._edges[side][piece] = known
        return known

    def _fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their text is merged anew.

        Merging goes on inside both pieces as if they were alone, until the two that meet at the
        border have a better merge than those that end them. So only the border is merged anew, backwards.
        """
        if len(self._pairs) >= REMEMBERED:
            self._pairs.clear()
        lefts, rights, scores = self._edge(left, -1), self._edge(right, 0), self.scores
        i = j = 0
        fit = True
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            score = scores.get(a + b)
            # Of equal merges the leftmost comes first.
            if score is not None and score > a_ends and score >= b_ends:
                fit = False
                break
            more_left, more_right = i + 1 < len(lefts), j + 1 < len(rights)
            if not (more_left or more_right):
                break
            # Undo the later of the two merges that made these pieces; of equal ones the right one.
            if more_left and (not more_right or lefts[i + 1][1] < rights[j + 1][1]):
                i += 1
            else:
                j += 1
        self._pairs[left, right] = fit
        return fit

    def split(self, word: str) -> list[str]:
        """Pieces of a word whose characters all are pieces, by backtracking."""
        pieces: list[str] = []
        at, last, pairs = 0, "", self._pairs
        failed = bytearray((len(word) >> 3) + 1)  # a bit for each position
        ahead = self.matcher.iter_long(word)  # the longest matches from here on, one after the other
        piece = word[:next(ahead)[0] + 1]
        while True:
            end = at + len(piece)
            if not piece:  # nothing fits here: step back and take a shorter piece there
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
                last = pieces[-1] if pieces else ""
            elif not failed[end >> 3] >> (end & 7) & 1 and (
                    not last or (known if (known := pairs.get((last, piece))) is not None else self._fit(last, piece))):
                pieces.append(piece)
                if end == len(word):
                    return pieces
                last, at = piece, end
                ahead = ahead or self.matcher.iter_long(word, at)
                piece = word[at:next(ahead)[0] + 1]
                continue
            piece, ahead = self._shorter[piece], None

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a word with the spaces before it; characters that are no pieces become bytes."""
        out: list[int] = []
        for part in self._known.split(word):
            if not part:
                continue
            if part[0] in self.ids:
                out += [self.ids[p] for p in (self._spaced(part) if part.startswith(SPACE * 2) else self.split(part))]
            else:
                out += [self.bytes[b] for b in part.encode("utf-8", "surrogatepass")]
        return tuple(out)

    def _spaced(self, part: str) -> list[str]:
        """Pieces of a word after several spaces: the last space goes with the word if that merges first."""
        word = part.lstrip(SPACE)
        spaces = len(part) - len(word)
        own = self.split(SPACE + word) if word else []
        if word and own[0] != SPACE:
            return self.merge(SPACE * (spaces - 1)) + own
        return self.merge(SPACE * spaces) + own[1:]

    def encode(self, text: str) -> list[int]:
        """Ids of a text without an end id."""
        words = _CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return [*chain.from_iterable(map(self._words.__getitem__, words))]

    def forget(self) -> None:
        """Frees the words and pairs remembered so far."""
        self._words = _Words(self.encode_word)
        self._pairs.clear()

    def written(self, ids: list[int]) -> str:
        """Ids as decimal numbers, joined by spaces."""
        return " ".join(map(self._numbers.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """Text of ids; control ids give nothing, bytes that are not UTF-8 give U+FFFD each."""
        text = "".join(map(self._shown.__getitem__, ids)).replace(SPACE, " ")
        text = _BYTE_RUN.sub(lambda m: bytes(ord(c) - BYTE_CHARS for c in m[0]).decode("utf-8", "replace"), text)
        return text[1:] if text.startswith(" ") else text


class _Words(dict):
    """Ids of words, computed when first asked for; lets go of those not used since it was last full."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word) or self.encode(word)
        if len(word) < 100:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def shared_model(spark: SparkSession, path: str) -> str:
    """Sends a model file to all executors; returns the name by which SparkFiles finds it there."""
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """The other columns of `documents` (text, ...) with `ids`, the piece ids of the text, the end id last.

    A null or empty text has the end id only; a column `ids` is replaced. Results leave a task in
    batches of a few rows, so that it never holds the ids of a whole input batch.
    """
    name = shared_model(documents.sparkSession, model_path)
    kept = documents.drop("text", "ids")
    columns = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(start, ROWS_OUT)
                ids = [np.array([*model.encode(t.as_py() or ""), model.end_id], np.int32) for t in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), lists], [*columns, "ids"])
        model.forget()  # the worker lives on and may serve other stages

    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return documents.select(*columns, "text").mapInArrow(encode, schema)


def round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Encodes every text, decodes its ids, and returns doc_id, n_tokens, ids_sha256 and decoded_sha256.

    Ids end with the end id. The digests are of the decimal ids, joined by spaces, and of the decoded
    text in UTF-8. A null or empty text has the end id only. Repeated rows are encoded each.
    """
    name = shared_model(documents.sparkSession, model_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        model = load_model(SparkFiles.get(name))
        rows = []
        for t in texts:
            ids = [*model.encode(t or ""), model.end_id]
            rows.append((len(ids), hashlib.sha256(model.written(ids).encode()).hexdigest(),
                         hashlib.sha256(model.decode(ids).encode("utf-8", "surrogatepass")).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("_ids")).select("doc_id", "_ids.*")
