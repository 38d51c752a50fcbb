"""Near-duplicate documents by exact Jaccard similarity of their word n-gram sets.

Sets meet in three steps. Min-hash keys name the sets that are worth comparing, in clusters: 50
keys of four minima each miss a pair at the threshold of 0.75 with probability 6e-9, and nearer
pairs less. In each cluster all sets are compared with its best connected one. Sets that are
not linked to it are stored, in global order of their n-grams, in prefix trees against which
all sets of the cluster are run: shared prefixes are counted once, and a subtree is left as soon
as its remaining lengths cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.common import cut_lineage
from fraudlens.llm.components import connected_components

BANDS, ROWS = 50, 4
#: Sets in one prefix tree, and sets that one task runs against it.
TREE_SETS, QUERY_SETS = 256, 4096
#: Bytes of text that are hashed together.
BLOCK_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTORS = _RANDOM.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_MINIMA = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(BLOCK_BYTES, _BASE), _powers(BLOCK_BYTES, pow(_BASE, -1, 1 << 64))


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of every word of a UTF-8 text, without regard to the case of A-Z."""
    data = np.frombuffer(text, np.uint8)
    space = np.concatenate(([True], _IS_SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + BLOCK_BYTES - 1, "right")))
        high = ends[last - 1]
        if high - low >= BLOCK_BYTES:  # one very long word
            word = data[low:high]
            h = np.uint64(0)
            for k in range(0, len(word), BLOCK_BYTES):
                part = _BYTE_VALUES[word[k:k + BLOCK_BYTES]]
                h = _mixed(np.array([h + (part * _UP[:len(part)]).sum(dtype=np.uint64)], np.uint64))[0]
            out[first] = h
        else:
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data[low:high]] * _UP[:high - low], dtype=np.uint64)))
            a, b = starts[first:last] - low, ends[first:last] - low
            out[first:last] = (sums[b] - sums[a]) * _DOWN[a] + (b - a).astype(np.uint64)
        first = last
    return _mixed(out)


def shingles(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; of all its words if it has fewer than n."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    size = min(n, len(words))
    if not size:
        return words
    grams = sum((words[k:len(words) - size + 1 + k] * _FACTORS[(k + size) % 16] for k in range(size)), np.uint64(size))
    return np.unique(_mixed(grams))


def _set_id(grams: np.ndarray) -> int:
    """Hash of a set that does not depend on its order."""
    both = grams.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))
    return int((_mixed(both) ^ np.bitwise_xor.reduce(grams)).view(np.int64)[0])


def _keys(grams: np.ndarray) -> np.ndarray:
    """Min-hash keys of a set, one for each band."""
    least = np.full(len(_MINIMA), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(grams), 512):
        np.minimum(least, np.multiply.outer(grams[k:k + 512], _MINIMA).min(axis=0), out=least)
    bands = least.reshape(BANDS, ROWS) * _FACTORS[:ROWS]
    return _mixed(bands.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketches(frames: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            grams = shingles(text, n)
            rows.append((doc_id, len(grams), _set_id(grams), _keys(grams)) if len(grams) else (doc_id, 0, None, None))
        out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "keys"])
        yield out.astype({"doc_id": "Int64", "set_id": "Int64"})


class PrefixTree:
    """Sorted sets stored by common prefixes.

    In sorted order each set shares its first items with the one before. Its node holds only the
    items after these, and hangs from the node that holds the last shared item.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
        self.sizes = [len(sets[i]) for i in self.order]
        self.shared, self.parents, parts, path = [], [], [], []
        before = np.zeros(0, np.uint64)
        for place, own in enumerate(sets[i] for i in self.order):
            k = min(len(before), len(own))
            differ = np.flatnonzero(before[:k] != own[:k])
            shared = int(differ[0]) if len(differ) else k
            while path and self.shared[path[-1]] >= shared:
                path.pop()
            self.parents.append(path[-1] if path else -1)
            self.shared.append(shared)
            path.append(place)
            parts.append(own[shared:])
            before = own
        items = np.concatenate(parts)
        self.by_item = np.argsort(items, kind="stable")
        self.items = items[self.by_item]
        ends = np.cumsum([len(p) for p in parts])
        self.starts, self.ends = ends - [len(p) for p in parts], ends
        above, shared = np.array(self.parents), np.array(self.shared)
        self.from_ = self.starts[above]
        self.branch = np.where(above < 0, self.from_, self.from_ + shared - shared[above])

    def links(self, query: np.ndarray, percent: int) -> list[int]:
        """Places (in the list given) of the sets whose similarity with `query` is high enough.

        The items of a shared prefix are counted once. A linked set has at most `most` items that
        the query lacks; a prefix with more of them rules out the sets below it.
        """
        first, last = np.searchsorted(self.items, query, "left"), np.searchsorted(self.items, query, "right")
        counts = last - first
        total = int(counts.sum())
        if not total:
            return []
        hit = np.zeros(len(self.items) + 1, np.int32)
        hit[self.by_item[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(total)] + 1] = 1
        hits = np.cumsum(hit)
        above = (hits[self.branch] - hits[self.from_]).tolist()
        own = (hits[self.ends] - hits[self.starts]).tolist()
        most = len(query) * (100 - percent) // percent
        found, known = [], [0] * len(own)
        for i, (parent, shared, size) in enumerate(zip(self.parents, self.shared, self.sizes, strict=True)):
            if parent >= 0:
                known[i] = known[parent] + above[i]
                if shared - known[i] > most:
                    continue
            both = known[i] + own[i]
            if 100 * both >= percent * (size + len(query) - both):
                found.append(self.order[i])
        return found


def _join_group(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the sets of one prefix tree and those run against it, as a star per connected part."""
    stored, run = frame[frame["stored"]], frame[~frame["stored"]]
    tree = PrefixTree([np.asarray(g).view(np.uint64) for g in stored["grams"]])
    ids, parent = stored["set_id"].tolist(), {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for set_id, grams in zip(run["set_id"], run["grams"], strict=True):
        for k in tree.links(np.asarray(grams).view(np.uint64), percent):
            parent[root(ids[k])] = root(set_id)
    return pd.DataFrame([(x, root(x)) for x in [*parent] if root(x) != x], columns=["a", "b"], dtype="int64")


def _clusters(sets: DataFrame) -> DataFrame:
    """Cluster of every row of `sets` (set_id, keys) that shares a key with another, and how well it is connected."""
    entries = sets.select("set_id", F.explode("keys").alias("key"))
    shared = (entries.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("_last"), F.count("*").alias("members"))
              .where("hub <> _last").drop("_last"))
    edges = cut_lineage(entries.join(shared, "key").groupBy("set_id", "hub").agg(F.sum("members").alias("weight")))
    found = connected_components(edges.select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    return (edges.groupBy("set_id").agg(F.sum("weight").alias("weight"))
            .join(found.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")), "set_id"))


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar rows of `members` (cluster, weight, set_id, grams) in each cluster."""
    centres = (members.groupBy("cluster").agg(F.max(F.struct("weight", "set_id")).alias("top"), F.count("*").alias("size"))
               .select("size", F.col("top.set_id").alias("centre")))
    centres = members.join(centres, F.col("set_id") == F.col("centre")).select("cluster", "centre", "size", F.col("grams").alias("centre_grams"))
    both = F.size(F.array_intersect("grams", "centre_grams"))
    compared = cut_lineage(members.join(centres, "cluster").select(
        "cluster", "size", "set_id", "centre",
        (100 * both >= percent * (F.size("grams") + F.size("centre_grams") - both)).alias("linked")))
    open_clusters = (compared.where(F.col("size") > 2).groupBy("cluster")
                     .agg(F.first("size").alias("size"), F.count_if(~F.col("linked")).alias("loose")).where("loose > 0")
                     .select("cluster", F.ceil(F.col("loose") / TREE_SETS).alias("trees"), F.ceil(F.col("size") / QUERY_SETS).alias("parts")))
    rows = members.join(open_clusters, "cluster").join(compared.select("set_id", "linked"), "set_id")
    place, every = F.xxhash64("set_id"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = rows.where(~F.col("linked")).select("cluster", "set_id", "grams", F.lit(True).alias("stored"),
                                                 F.pmod(place, F.col("trees")).alias("tree"), every("parts").alias("part"))
    run = rows.select("cluster", "set_id", "grams", F.lit(False).alias("stored"),
                      every("trees").alias("tree"), F.pmod(place, F.col("parts")).alias("part"))
    met = (stored.unionByName(run).groupBy("cluster", "tree", "part")
           .applyInPandas(lambda frame: _join_group(frame, percent), "a long, b long"))
    return compared.where("linked").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).union(met)


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents connected by n-gram sets of at least `percent` % Jaccard similarity (75 or more).

    Returns one row per row of `documents` (doc_id, text): doc_id, n_shingles (size of its set) and
    component_id (smallest doc_id of its group). Words are split at ASCII white space, and A-Z count as
    a-z. A text with fewer than n words has one n-gram, all of it; one without words has none and
    links with nothing. Copies are compared once. N-grams and sets are known by 64-bit hashes. Rows
    without a doc_id join the groups of equal texts; rows that repeat a doc_id count each.
    """
    ids = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = cut_lineage(ids.mapInPandas(lambda frames: _sketches(frames, n), "doc_id long, n_shingles long, set_id long, keys array<long>"))
    filled = sketches.where("n_shingles > 0")
    clusters = _clusters(filled.select("set_id", "keys").dropDuplicates(["set_id"]))
    owners = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    @F.pandas_udf("array<long>")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, n).view(np.int64) for t in texts])

    members = cut_lineage(ids.join(clusters.join(owners, "set_id"), "doc_id")
                          .select("cluster", "weight", "set_id", grams("text").alias("grams")).where(F.size("grams") > 0))
    groups = connected_components(_links(members, percent)).select(F.col("node").alias("set_id"), "component")
    placed = sketches.drop("keys").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
