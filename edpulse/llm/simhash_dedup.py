"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in a few bits are linked, and linked documents
form groups.  The search joins distinct fingerprints only, so exact copies cost one row.

With at most ``max_bits`` differing bits and ``max_bits + 2`` blocks of bits, two linked
fingerprints agree on at least two whole blocks.  Each fingerprint therefore goes to one
bucket for every pair of blocks, and no link is lost.  Within its buckets a task sorts the
fingerprints by Gray rank and builds a tree over them: a node keeps the bits that all
fingerprints below it share.  Two nodes are compared on their shared bits from the top down,
differences add up, and a pair of nodes is dropped with everything below it once they exceed
the limit.  Tasks return spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edpulse.llm.frames import checkpointed, free_name, stored

#: Children of a node of the tree, and node pairs compared at once.
FANOUT, PAIRS_AT_ONCE = 8, 1 << 15

#: Links that one task joins into groups.
LINKS_AT_ONCE = 1_000_000

_BYTE_LANES = np.arange(8, dtype=np.int64) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the shingles of ``words`` words, as an unsigned number.

    A-Z are lower-cased and words are split at ASCII white space.  A shorter text is one
    shingle; a text without words has fingerprint 0.  A bit is set if over half of the
    shingles' 64-bit hashes have it.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(joined, 42)
    starts = np.zeros(len(found) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1, out=starts[1:])
    starts = starts.tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[words:])])
    # Count each byte value in each of the eight byte places; the values' bits then give the bit counts.
    places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _BYTE_LANES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(places)).tobytes(), "big")


def fingerprints(docs: DataFrame, text_col: str = "text", words: int = 4) -> DataFrame:
    """``docs`` with the text replaced by ``fingerprint``, a signed 64-bit integer."""
    others = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch.column(len(others)).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(prints.view(np.int64))], names=[*others, "fingerprint"])

    narrow = docs.select(*others, text_col)
    return narrow.mapInArrow(run, T.StructType([*narrow.schema.fields[:-1], T.StructField("fingerprint", T.LongType())]))


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def _shared(prints: np.ndarray, masks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per group of rows that begins at ``starts``: the bits that all of them have and agree on."""
    ones = np.bitwise_and.reduceat(prints & masks, starts)
    zeros = np.bitwise_and.reduceat(~prints & masks, starts)
    return ones | zeros


def close_pairs(buckets: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one bucket within ``max_bits`` differing bits, in bounded pieces.

    Rows are sorted by bucket and Gray rank.  The trees of all buckets are walked together:
    level 0 has the fingerprints, each next level groups up to ``FANOUT`` nodes of one bucket.
    """
    everything = np.full(len(prints), ~np.uint64(0))
    levels, of = [(prints, everything, np.arange(len(prints) + 1))], buckets
    while len(of) and (of[1:] == of[:-1]).any():
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        place = np.arange(len(of)) - np.repeat(first, np.diff(np.r_[first, len(of)]))
        starts = np.flatnonzero(place % FANOUT == 0)
        patterns, masks, _ = levels[-1]
        levels.append((patterns[starts], _shared(patterns, masks, starts), np.r_[starts, len(of)]))
        of = of[starts]
    top = len(levels) - 1
    nodes = np.arange(len(levels[top][0]))
    work = [(top, nodes, nodes, np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.uint64))]
    while work:
        level, a, b, apart, seen = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            work += [(level, *(x[i:i + PAIRS_AT_ONCE] for x in (a, b, apart, seen))) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        patterns, masks, children = levels[level]
        both = masks[a] & masks[b]
        apart = apart + np.bitwise_count((patterns[a] ^ patterns[b]) & both & ~seen)
        near = apart <= max_bits
        a, b, apart, both = a[near], b[near], apart[near], both[near]
        if level == 0:
            if (a < b).any():
                yield a[a < b], b[a < b]
            continue
        wide, high = np.diff(children)[a], np.diff(children)[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        below_a, below_b = children[a[pair]] + k // high[pair], children[b[pair]] + k % high[pair]
        once = below_a <= below_b
        work.append((level - 1, below_a[once], below_b[once], apart[pair][once], both[pair][once]))


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the first position of each position's group, after groups that ``a`` and ``b`` link have become one."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _spanning(buckets: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each linked fingerprint to the first one of its group, in place of all pairs."""
    _, at, size = np.unique(buckets, return_inverse=True, return_counts=True)
    shared = size[at] > 1
    buckets, prints = buckets[shared], prints[shared]
    order = np.lexsort((gray_rank(prints), buckets))
    buckets, prints = buckets[order], prints[order]
    root = np.arange(len(prints))
    for a, b in close_pairs(buckets, prints, max_bits):
        root = joined(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``distinct`` (column ``fingerprint``) within ``max_bits`` bits.

    Groups of linked fingerprints are the same as with all pairs, but a group needs few links.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    bits = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    bucketed = (distinct.select("fingerprint", F.posexplode(bits).alias("blocks", "bits"))
                .select(F.xxhash64("blocks", "bits").alias("bucket"), "fingerprint"))
    ordered = bucketed.repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(end: int) -> pa.RecordBatch:
            a, b = _spanning(buckets[:end], prints[:end], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            buckets = np.concatenate([buckets, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
            if whole >= 100_000:
                yield found(whole)
                buckets, prints = buckets[whole:], prints[whole:]
        if len(buckets):
            yield found(len(buckets))

    return ordered.mapInArrow(run, "a bigint, b bigint").distinct()


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` from each node but the smallest of a group to that one, in place of all links of a task."""
    links = list(batches)
    if not links:
        return
    a, b = (pa.chunked_array([x.column(i) for x in links]).combine_chunks() for i in (0, 1))
    nodes = pc.unique(pa.concat_arrays([a, b]))
    nodes = nodes.take(pc.array_sort_indices(nodes))
    root = joined(np.arange(len(nodes)), pc.index_in(a, nodes).to_numpy(), pc.index_in(b, nodes).to_numpy())
    linked = np.flatnonzero(root != np.arange(len(root)))
    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(root[linked]))], names=["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``), the root being the smallest node of its component.

    Tasks first join up to about ``LINKS_AT_ONCE`` links each, which leaves one link for a node and task.  If
    that took several tasks, rounds over all links follow.  Each round points nodes at the smallest neighbour, first their larger neighbours and then
    themselves, until the links no longer change.  That takes a number of rounds that grows with
    the logarithm of a component's size.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    # A stored table has its true size; estimates for checkpoints of joins would square with every round.
    links = stored(links.filter("a <> b").select(larger, smaller).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def step(around: DataFrame, of_larger: bool) -> DataFrame:
        # Both readers share one shuffle.  Storing these small tables in every step would take more room than their rows.
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = around.join(least, "a")
        moved = moved.filter("b > a") if of_larger else moved
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not of_larger:
            out = out.union(least.select("a", F.col("least").alias("b")))
        return out.filter("a <> b").select(larger, smaller).distinct()

    tasks = max(1, -(-links.count() // LINKS_AT_ONCE))
    links = stored(links.coalesce(tasks).mapInArrow(_stars, links.schema))
    before = state(links) if tasks > 1 else (0,)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = step(both, of_larger=True)
        links = stored(step(stars, of_larger=False))
        after = state(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _grouped(docs: DataFrame, id_col: str, text_col: str, words: int, max_bits: int) -> DataFrame:
    """``id, row_key, fingerprint, root, component_id`` for each row; the key identifies a row by id and text."""
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
                       F.col(text_col).alias("text"))
    printed = checkpointed(fingerprints(rows, "text", words))
    distinct = checkpointed(printed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = checkpointed(connected(fingerprint_links(distinct, max_bits)))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = checkpointed(members.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = checkpointed(members.groupBy("root").agg(F.min("first").alias("component_id")))
    named = checkpointed(members.join(groups, "root").select("fingerprint", "root", "component_id"))
    return printed.join(named, "fingerprint").select("id", "row_key", "fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``<id>, fingerprint, component_id`` for each row, the latter the smallest id reachable by links.

    Fingerprints link at ``max_bits`` or fewer differing bits.  Texts without words (null, empty)
    all have fingerprint 0 and link like any other.  A null id never names a group that has other
    ids.  Repeated rows are all returned; other columns are not.
    """
    return (_grouped(docs, id_col, text_col, words, max_bits)
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Repeated rows are copies too.  Rows with a null id stay only if their group has no other.
    """
    key = free_name(docs, "row_key")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))["row_key"].alias(key)
    kept = _grouped(docs, id_col, text_col, words, max_bits).groupBy("root").agg(first).select(key)
    return (docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col))).join(kept, key, "left_semi")
            .dropDuplicates([key]).select(*docs.columns))
