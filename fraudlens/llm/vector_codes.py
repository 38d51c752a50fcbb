"""Product codes of vectors: each part of a vector is named by the nearest entry of that part's codebook.

Parts and entries are filled up with zeros to a power of two and go through an integer Walsh-Hadamard
transform, which multiplies all squared distances by the same power of two. Its coefficients are
compared by sequency, smooth patterns first, as these tell most. An entry goes as soon as its sum
exceeds the distance of the best guess, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import cut_lineage
from fraudlens.llm.vectors import LARGEST, as_long, finite_vectors, whole_numbers, width


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform of the last axis, filled up to a power of two, in natural order."""
    length = rows.shape[-1]
    size = 1 << max(length - 1, 0).bit_length()
    out = np.concatenate([rows, np.zeros((*rows.shape[:-1], size - length), rows.dtype)], -1)
    step = 1
    while step < size:
        pairs = out.reshape(*rows.shape[:-1], size // (2 * step), 2, step)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        out = np.stack([a + b, a - b], -2).reshape(*rows.shape[:-1], size)
        step *= 2
    return out


@lru_cache(maxsize=8)
def sequency_order(size: int) -> np.ndarray:
    """Coefficients by the sign changes of their patterns."""
    return np.argsort((np.diff(walsh_hadamard(np.eye(size, dtype=np.int64)), axis=1) != 0).sum(1))


def by_sequency(rows: np.ndarray) -> np.ndarray:
    out = walsh_hadamard(rows)
    return out[..., sequency_order(out.shape[-1])]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each row, ties to the smaller, and the scaled squared distance; both transformed."""
    size = rows.shape[1]
    first = max(1, size // 4)
    sums = ((rows[:, None, :first] - entries[None, :, :first]) ** 2).sum(2)
    guess = sums.argmin(1)
    bound = sums[np.arange(len(rows)), guess] + ((rows[:, first:] - entries[guess, first:]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bound[:, None])
    left = sums[row, entry]
    for c in range(first, size):
        left = left + (rows[row, c] - entries[entry, c]) ** 2
        stay = (left <= bound[row]).astype(bool)
        row, entry, left = row[stay], entry[stay], left[stay]
    distances = np.repeat(bound[:, None] + 1, len(entries), 1)
    distances[row, entry] = left
    index = distances.argmin(1)
    return index, distances[np.arange(len(rows)), index]


class Codebooks:
    """Entries of all parts as integers, (parts, entries, components of a part)."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.scale = scale
        self.parts, _, self.length = entries.shape
        self.size = 1 << max(self.length - 1, 0).bit_length()
        # Up to this, sums of squares of transformed differences stay below 2^62.
        self.safe = 2**30 / self.size**1.5
        self.entries = entries.astype(np.int64 if np.abs(entries).max(initial=0) <= self.safe else object)
        self.transformed = by_sequency(self.entries)

    def read(self, column: pa.Array) -> np.ndarray:
        """Vectors cut into parts, (vectors, parts, components of a part)."""
        return whole_numbers(column, self.scale, self.parts * self.length, self.safe).reshape(len(column), self.parts, self.length)

    def assign(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code and squared distance of each part of each vector."""
        turned = by_sequency(rows)
        found = [nearest(turned[:, p], self.transformed[p]) for p in range(self.parts)]
        return np.stack([index for index, _ in found], 1), np.stack([distance // self.size for _, distance in found], 1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def next_codebooks(vectors: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Entries replaced by the mean, rounded down, of the parts that are nearest to them; unused entries stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.entries.shape, object), np.zeros(books.entries.shape[:2], np.int64)
        for batch in batches:
            rows = books.read(batch[vector])
            codes, _ = books.assign(rows)
            for p in range(books.parts):
                for e in np.unique(codes[:, p]):
                    own = rows[codes[:, p] == e, p]
                    totals[p, e] += own.sum(0).astype(object)
                    counts[p, e] += len(own)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array([[Decimal(int(v)) for v in totals[p, e]] for p, e in zip(part, entry)], pa.list_(pa.decimal128(38, 0)))],
            ["part", "entry", "rows", "totals"])

    partial = vectors.select(vector).mapInArrow(sums, "part long, entry long, rows long, totals array<decimal(38,0)>")
    summed = (partial.select("part", "entry", "rows", F.posexplode("totals").alias("position", "total"))
              .groupBy("part", "entry", "position").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")))
    entries = books.entries.astype(object)
    for r in summed.collect():  # one row for each number of the codebooks at most
        entries[r["part"], r["entry"], r["position"]] = int(r["total"]) // r["rows"]
    return Codebooks(entries, books.scale)


def encode(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
           parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all vectors, as vec_id, code, error, label_error and codebooks_sha256.

    Components become floor(scale * x). Codebooks start as the parts of the vectors with the smallest ids and
    are refined `rounds` times over all vectors. `code` has two hex digits for each part, `error` is the squared
    distance to the entries it names, and `label_error` adds that up over equal labels, nulls together.

    Vectors that are null or hold nulls, NaN or infinities are left out. Shorter vectors, or such whose length is
    no multiple of `parts`, end with zeros. Repeated rows count each; ties go to the smaller index. An empty table gives
    no rows. Errors beyond a long are given as the largest long. Other columns are left out.

    `vectors` is read once a round, so pass a stored table.
    """
    kept = finite_vectors(vectors.select(F.col(id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label")), "vector")
    length = -(-width(kept, "vector") // parts)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow().column(0)
    start = whole_numbers(first, scale, parts * length, 2**30).reshape(len(first), parts, length).swapaxes(0, 1)
    books = Codebooks(start, scale)
    for _ in range(rounds if len(first) and length else 0):
        books = next_codebooks(kept, "vector", books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = books.assign(books.read(batch["vector"]))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([bytes(c).hex() for c in codes.astype(np.uint8)]),
                 pa.array([min(sum(e), LARGEST) for e in errors.tolist()], pa.int64())], ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    coded = cut_lineage(kept.mapInArrow(code, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(as_long(F.sum(F.col("error").cast("decimal(38,0)"))).alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
