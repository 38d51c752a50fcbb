"""Removal of lines that many documents share.

Two Bloom filters find the candidates: a line's hash enters the first filter when it is seen
once, and the second when the first already holds it. The filters are built in segments by
hash range, each by one task from the hashes of all documents. Only lines that the second
filter knows are shuffled, to count their documents exactly and to choose the one that keeps
them. A full filter lets more lines through to that count, but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import ASCII_SPACE, cut_lineage

SPACE = ASCII_SPACE.encode()
#: Bits of one segment of a filter.
SEGMENT_BITS = 1 << 20


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """Key digest of every line of a text, None for lines too short to count.

    The key is the line without ASCII white space at its ends and with A-Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in (text or "").split("\n"):
        key = line.strip(ASCII_SPACE)
        keys.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= min_chars else None)
    return keys


def _places(digests: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment and two bits in it for each digest, given as rows of two 64-bit numbers."""
    low, high = digests[:, 0], digests[:, 1]
    return (high % np.uint64(segments)).astype(np.int64), (low % np.uint64(SEGMENT_BITS)).astype(np.int64), ((low >> np.uint64(32)) % np.uint64(SEGMENT_BITS)).astype(np.int64)


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


def repeated_line_filter(texts: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """The second filter over all rows of `texts` (text): one row of packed bits per segment.

    Holds every line key that two or more rows have, and few others.
    """
    segments = max(1, filter_bits // SEGMENT_BITS)

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            digests = [k for t in frame["text"] for k in {*line_keys(t, min_chars)} - {None}]
            if digests:
                of, a, b = _places(_numbers(digests), segments)
                order = np.argsort(of, kind="stable")
                starts = np.flatnonzero(np.diff(of[order], prepend=-1))
                pairs = np.split((a[order] << 32 | b[order]), starts[1:])
                yield pd.DataFrame({"segment": of[order][starts], "places": [p.tobytes() for p in pairs]})

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for frame in frames:
            for segment, packed in zip(frame["segment"], frame["places"], strict=True):
                once, twice = filters.setdefault(segment, (np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)))
                pairs, counts = np.unique(np.frombuffer(packed, dtype=np.int64), return_counts=True)
                a, b = pairs >> 32, pairs & 0xFFFFFFFF
                again = once[a] & once[b] | (counts > 1)
                for bits in (a, b):
                    twice[bits[again]] = True
                    once[bits] = True
        if filters:
            yield pd.DataFrame({"segment": [*filters], "bits": [np.packbits(twice).tobytes() for _, twice in filters.values()]})

    rows = (texts.select("text").mapInPandas(places, "segment long, places binary")
            .repartition("segment").mapInPandas(fill, "segment long, bits binary").collect())
    found = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for r in rows:
        found[r["segment"]] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return found


def shared_lines(documents: DataFrame, min_documents: int, min_chars: int, filter_bits: int) -> DataFrame:
    """Keys that each document loses, as rows of doc_id and digest."""
    sent = documents.sparkSession.sparkContext.broadcast(repeated_line_filter(documents, min_chars, filter_bits))

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = sent.value
        for frame in frames:
            ids, digests = [], []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                own = [*{*line_keys(text, min_chars)} - {None}]
                ids += [doc_id] * len(own)
                digests += own
            if digests:
                of, a, b = _places(_numbers(digests), len(twice))
                hit = lambda bits: twice[of, bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1
                keep = np.flatnonzero(hit(a) & hit(b))
                yield pd.DataFrame({"doc_id": pd.array([ids[i] for i in keep], dtype="Int64"), "digest": [digests[i] for i in keep]})

    ids = documents.select(F.col("doc_id").cast("long"), "text")
    found = cut_lineage(ids.mapInPandas(suspects, "doc_id long, digest binary"))
    shared = (found.groupBy("digest").agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
              .where(F.col("holders") >= min_documents).select("digest", "keeper"))
    return found.join(shared, "digest").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).select("doc_id", "digest")


def _without(texts: pd.Series, dropped: pd.Series, min_chars: int) -> pd.DataFrame:
    """Texts without the lines of the given keys, with their numbers of lines and of dropped ones."""
    rows = []
    for text, digests in zip(texts, dropped, strict=True):
        lines = (text or "").split("\n")
        kept = lines
        if digests is not None and len(digests):
            gone = {bytes(d) for d in digests}
            kept = [line for line, key in zip(lines, line_keys(text, min_chars), strict=True) if key not in gone]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20, filter_bits: int = 1 << 27) -> DataFrame:
    """`documents` without the lines that at least `min_documents` of them share, but for one holder.

    Lines are equal if their keys are (see `line_keys`); keys under `min_chars` characters always
    stay. The document with the largest doc_id keeps all its copies. Replaces `text` and adds
    n_lines (before) and n_dropped. A null or empty text is one empty line. Rows without a doc_id
    count as documents but never keep a shared line; rows that repeat a doc_id count each and
    fare alike. `filter_bits` bounds what is broadcast (16 MB by default).
    """
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        return _without(texts, dropped, min_chars)

    lost = (shared_lines(documents, min_documents, min_chars, filter_bits)
            .groupBy(F.col("doc_id").alias("_lost_by")).agg(F.collect_set("digest").alias("_lost")))
    joined = documents.join(lost, F.col("doc_id").eqNullSafe(F.col("_lost_by")), "left")
    return (joined.withColumn("_kept", without("text", "_lost"))
            .withColumn("text", F.col("_kept.text")).withColumn("n_lines", F.col("_kept.n_lines"))
            .withColumn("n_dropped", F.col("_kept.n_dropped")).drop("_kept", "_lost", "_lost_by"))
