"""Documents whose word shingles overlap: an exact Jaccard join over count-vector trees.

The shingles of a document are hashed into groups, and the counts per group are its point. Two
documents share at most the sum over the groups of the smaller count, so a tree whose nodes keep
the largest count per group rules out whole nodes. What survives is verified on the full sets.

One tree over a large corpus would have to be searched by every document. The join therefore deals
documents to small groups first:

1. Documents with equal shingle sets form one class, represented once from then on.
2. Minimum-hash bands deal the classes to buckets. A pair with the least similarity asked for
   misses every bucket with a probability below one in a billion (``BANDS``, ``ROWS``).
3. In each bucket a tree finds the points that could be linked; their connected groups are the
   candidates. No pairs are listed: a search visits every point once.
4. In each candidate group a tree and the full shingle sets give the true links.

Buckets and groups beyond ``group_limit`` members are cut into blocks, and every two blocks meet in
one task, so no task holds more than two blocks however large a group of copies is.

Defined results for odd input: texts without words are linked with nothing; a text shorter than a
shingle is one shingle; repeated rows are linked; a row whose id is null belongs to its component
but never names it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.common import runs, staged, text_bytes
from civic_metrics.llm.word_hash import mixed, shingle_keys, word_keys
from civic_metrics.operators.components import connected_components

SHINGLE, PERCENT = 5, 75
BANDS, ROWS = 25, 2
GROUP_LIMIT = 5_000
LEAF = 32

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2 ** 63, (BANDS * ROWS, 1), dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a whole text, in ascending order of their keys."""
    return np.unique(shingle_keys(word_keys(text.lower()), size))  # bytes.lower() changes A-Z only


def band_keys(found: np.ndarray) -> np.ndarray:
    """One bucket key per band from the smallest hashes of a non-empty set."""
    smallest = np.full(BANDS * ROWS, 2 ** 64 - 1, np.uint64)
    for start in range(0, len(found), 4096):
        np.minimum(smallest, (found[start:start + 4096] * _MULTIPLIERS).min(axis=1), out=smallest)
    keys = mixed(np.arange(BANDS, dtype=np.uint64))
    for row in range(ROWS):
        keys = mixed(keys + smallest[row::ROWS])
    return keys.view(np.int64)


def point(found: np.ndarray) -> np.ndarray:
    """Shingles per group. Larger sets get more groups, so that random overlap stays visible."""
    groups = 16
    while len(found) > 8 * groups:
        groups *= 2
    return np.bincount((found >> np.uint64(20)).astype(np.int64) % groups, minlength=groups).astype(np.uint16)


def _folded(counts: np.ndarray) -> np.ndarray:
    half = counts.shape[-1] // 2
    return counts[..., :half] + counts[..., half:]


class CountTree:
    """Points packed into leaves by set size, with the largest count per group of each leaf.

    Points with twice as many groups are folded, so that sets of nearly equal size always meet.
    """

    def __init__(self, points: list[np.ndarray], sizes: np.ndarray, percent: int) -> None:
        self._points, self._sizes, self._percent = points, sizes, percent
        self.alive = np.ones(len(points), bool)
        self._views = {}
        widths = np.array([len(p) for p in points])
        for width in {int(w) for w in widths} | {int(w) // 2 for w in widths if w > 16}:
            members = np.flatnonzero((widths == width) | (widths == 2 * width))
            members = members[np.argsort(sizes[members], kind="stable")]
            counts = np.stack([points[m] if len(points[m]) == width else _folded(points[m]) for m in members])
            corners = np.maximum.reduceat(counts, np.arange(0, len(members), LEAF), axis=0)
            self._views[width] = (members, counts, corners)

    def _possible(self, overlap: np.ndarray, one: int, other: np.ndarray) -> np.ndarray:
        """Whether sets of these sizes are linked if they share ``overlap`` shingles."""
        return (100 + self._percent) * overlap.astype(np.int64) >= self._percent * (one + other)

    def near(self, item: int) -> np.ndarray:
        """Points still alive that could be linked with ``item``."""
        found, own, size = [], self._points[item], int(self._sizes[item])
        for counts in (own, _folded(own)) if len(own) > 16 else (own,):
            members, rows, corners = self._views[len(counts)]
            smallest = self._sizes[members[::LEAF]]
            leaves = np.flatnonzero(self._possible(np.minimum(corners, counts).sum(axis=1), size, smallest))
            inside = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
            inside = inside[inside < len(members)]
            inside = inside[self.alive[members[inside]]]
            bound = np.minimum(rows[inside], counts).sum(axis=1)
            other = members[inside]
            limit = np.minimum(bound, np.minimum(size, self._sizes[other]))
            found.append(other[self._possible(limit, size, self._sizes[other])])
        return np.unique(np.concatenate(found))


def linked_groups(points: list[np.ndarray], sizes: np.ndarray, sets: list[np.ndarray] | None = None,
                  percent: int = PERCENT) -> np.ndarray:
    """For every item the first item of its connected group.

    Without ``sets`` two items count as linked if the tree can't rule it out, else if their sets
    overlap enough. Each item is searched for once, among those not reached yet.
    """
    tree, first = CountTree(points, sizes, percent), np.arange(len(points))
    for start in range(len(points)):
        waiting = [start] if tree.alive[start] else []
        tree.alive[start] = False
        while waiting and tree.alive.any():
            item = waiting.pop()
            near = tree.near(item)
            if sets is not None and len(near):
                own, others = sets[item], np.concatenate([sets[n] for n in near])
                place = np.minimum(np.searchsorted(own, others), len(own) - 1)
                ends = np.cumsum(sizes[near])
                shared = np.diff(np.concatenate([[0], np.cumsum(own[place] == others)[ends - 1]]))
                near = near[100 * shared >= percent * (len(own) + sizes[near] - shared)]
            tree.alive[near] = False
            first[near] = start
            waiting.extend(near.tolist())
    return first


def _class_of(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: number of shingles, class, bucket keys and point."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes, classes, bands, points = [], [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(len(found))
                classes.append(_class_of(found) if len(found) else None)
                bands.append(band_keys(found) if len(found) else None)
                points.append(point(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(points, pa.binary())],
                ["doc_id", "n_shingles", "class", "bands", "point"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        batches, f"doc_id {kind}, n_shingles long, class binary, bands array<long>, point binary")


def _sets(docs: DataFrame) -> DataFrame:
    """Class, size, point and all shingle keys of every text with a word."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [s for s in (shingles(text.as_py()) for text in batch.column("text")) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_class_of, found), pa.binary()), pa.array(map(len, found), pa.int64()),
                 pa.array([point(s).tobytes() for s in found], pa.binary()),
                 pa.array([s.tobytes() for s in found], pa.binary())],
                ["class", "n_shingles", "point", "shingles"])

    return docs.select(text_bytes().alias("text")).mapInArrow(
        batches, "class binary, n_shingles long, point binary, shingles binary")


def _dealt(members: DataFrame, group: str, limit: int) -> DataFrame:
    """Rows of ``members`` with the task (``one``, ``two``) in which blocks of their group meet."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / limit).cast("int")
    return (members.join(sizes, group)
            .withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
            .drop("members", "block", "other"))


def _links(members: DataFrame, group: str, solve: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (``class``, ``key``) from each member to the first member of its connected group."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: list[bytes] = []
        firsts: list[bytes] = []
        for table in runs(rows, [group, "one", "two"]):
            if table.num_rows > 1:
                first = solve(table)
                moved = np.flatnonzero(first != np.arange(len(first)))
                names = table.column("class").to_pylist() if len(moved) else []
                items += [names[m] for m in moved]
                firsts += [names[first[m]] for m in moved]
            if len(items) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(firsts)], ["class", "key"])
                items, firsts = [], []
        if items:
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(firsts)], ["class", "key"])

    return (members.repartition(group, "one", "two").sortWithinPartitions(group, "one", "two", "class")
            .mapInArrow(batches, "class binary, key binary").distinct())


def _connected(links: DataFrame) -> DataFrame:
    """``class, component`` for every class with a link."""
    links = staged(links, "links")
    ends = links.select("class").union(links.select("key")).distinct()
    members = links.union(ends.select("class", F.col("class").alias("key")))
    return connected_components(links.sparkSession, ends, members, "class", "key")


def _points(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(p, np.uint16) for p in table.column("point").to_pylist()]


def components(docs: DataFrame, *, percent: int = PERCENT, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Per document (doc_id, text): its number of shingles and the smallest id it is linked with."""
    sketches = staged(_sketches(docs), "sketches")
    linked = sketches.where("n_shingles > 0")
    classes = linked.groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    # Buckets that hold two classes or more, then the classes that could be linked in them.
    buckets = linked.select("class", F.explode("bands").alias("bucket")).distinct()
    shape = linked.groupBy("class").agg(F.first("n_shingles").alias("n_shingles"), F.first("point").alias("point"))
    members = _dealt(buckets, "bucket", group_limit).join(shape, "class")
    near = _connected(_links(members, "bucket", lambda table: linked_groups(
        _points(table), table.column("n_shingles").to_numpy(), percent=percent)))

    # The full shingle sets of one document per candidate class.
    chosen = near.join(classes, "class").select("doc_id").distinct()
    texts = docs.select("doc_id", "text").alias("d").join(
        chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), "left_semi")
    sets = _sets(texts).dropDuplicates(["class"]).join(near, "class")
    true_links = _connected(_links(_dealt(sets, "component", group_limit), "component", lambda table: linked_groups(
        _points(table), table.column("n_shingles").to_numpy(),
        [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)))
    named = (classes.join(true_links, "class", "left")
             .select("class", "doc_id", F.coalesce("component", "class").alias("component")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(smallest, "component").select("class", "component_id")
    return (sketches.select("doc_id", "n_shingles", "class").join(names, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
