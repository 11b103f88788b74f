"""Near-duplicate documents by the share of word shingles that they have in common.

One hash function orders all shingles, and a document's sketch is its lowest hashes.  Two similar
documents have many of them in common.  Inverted lists tell which documents retain a value; a document
looks for partners only in its shortest lists, so many that similar documents must meet in one.
Documents that meet there, directly or through others, are a cluster.

Only the texts of clusters are read again.  They are sent to the task of their cluster, which compares
their full sets and returns links, one for each document at most.  Large clusters are dealt out in parts, and
each two parts meet in a task.  Documents with equal sets are one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edpulse.llm.frames import by_size, checkpointed, stored
from edpulse.llm.simhash_dedup import connected
from edpulse.llm.word_hashes import extended, mixed, word_hashes

#: Characters of text handled together.
TEXT_AT_ONCE = 4_000_000

#: Hashes in a sketch.
RETAINED = 64

#: The chance that a pair of just sufficient similarity is missed stays below this.
MISSED = 1e-9

#: Documents with which all others of a cluster are compared before the next look whether all are in one group.
MORE_HUBS = 16

#: Shingles in one part of a cluster.
SHINGLES_AT_ONCE = 500_000

#: Bits of the filter for texts that are read again.
FILTER_BITS = 1 << 24

_BLANKS = b" \t\n\x0b\x0c\r"
_PLAIN = bytes(10 if b in _BLANKS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted 63-bit hashes of its different shingles.

    A-Z are lower-cased, and words are split at ASCII white space.  A text of fewer words is one shingle, one without words none.
    """
    coded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n" + b"\n".join(coded).translate(_PLAIN) + b"\n", np.uint8)
    blank = data == 10
    starts, ends = np.flatnonzero(~blank[1:] & blank[:-1]) + 1, np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    hashes = word_hashes(data, starts, ends)
    edges = np.searchsorted(starts, np.cumsum([1, *[len(c) + 1 for c in coded]]))
    keys = mixed(hashes)
    for n in range(1, words):
        keys = extended(keys[:len(hashes) - n], hashes[n:])
    for a, b in zip(edges, edges[1:]):
        if 0 < b - a < words:
            key = mixed(hashes[a:a + 1])
            for word in hashes[a + 1:b]:
                key = extended(key, np.array([word]))
        else:
            key = keys[a:max(a, b - words + 1)]
        key = np.sort(key >> np.uint64(1))
        yield key[np.r_[True, key[1:] != key[:-1]]] if len(key) else key


def digest(hashes: np.ndarray) -> bytes:
    """Names a set of shingles."""
    return xxhash.xxh128_digest(hashes.tobytes())


def sketches(rows: DataFrame, words: int) -> DataFrame:
    """``id, row_key, n_shingles, digest, hashes`` for ``id, row_key, text``: the lowest hashes of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start = batch.column(2).to_pylist(), 0
            for part in by_size(texts, TEXT_AT_ONCE):
                sizes, names, held = zip(*((len(s), digest(s), s[:RETAINED].copy()) for s in shingle_sets(texts[part], words)))
                offsets = np.cumsum([0, *map(len, held)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(start, len(sizes)) for i in (0, 1)), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                     pa.ListArray.from_arrays(offsets, np.concatenate(held).view(np.int64))],
                    names=["id", "row_key", "n_shingles", "digest", "hashes"])
                start += len(sizes)

    return rows.mapInArrow(run, T.StructType([
        rows.schema["id"], rows.schema["row_key"], T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("hashes", T.ArrayType(T.LongType()))]))


def least_shared(size: int, similar_pct: int) -> int:
    """How many of the ``size`` lowest hashes of two sets together both have, but for a chance of ``MISSED``."""
    s, chance = similar_pct / 100, 0.0
    for shared in range(size + 1):
        chance += math.comb(size, shared) * s ** shared * (1 - s) ** (size - shared)
        if chance > MISSED:
            return shared
    return size


def similar_sets(texts: list[str], words: int, similar_pct: int) -> tuple[list[bytes], list[bytes]]:
    """Links between the digests of ``texts`` that join all those that similar ones connect."""
    sets = {digest(s): s for s in shingle_sets(texts, words)}
    names, sizes = list(sets), np.array([len(s) for s in sets.values()])
    values, codes = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
    owner, ends = np.repeat(np.arange(len(names)), sizes), np.cumsum(sizes)
    root, has = np.arange(len(names)), np.zeros(len(values), bool)
    for hub, (size, end) in enumerate(zip(sizes, ends)):
        if hub % MORE_HUBS == 0 and not root.any():
            break
        own = codes[end - size:end]
        has[own] = True
        common = np.bincount(owner[end:][has[codes[end:]]], minlength=len(names))
        has[own] = False
        near = np.flatnonzero((common > 0) & (100 * common >= similar_pct * (size + sizes - common)))
        if len(near):
            groups = root[np.r_[hub, near]]
            root[np.isin(root, groups)] = groups.min()
    linked = np.flatnonzero(root != np.arange(len(root)))
    return [names[i] for i in linked], [names[i] for i in root[linked]]


def mostly_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with each ``row_key`` of ``wanted`` and few others, so that a join needn't shuffle all texts.

    The filter that all tasks get has one bit for many keys, and its size is limited.
    """
    word, bit = F.shiftright(F.pmod("row_key", F.lit(FILTER_BITS)), 6), F.pmod("row_key", F.lit(64)).cast("int")
    bits = wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(bits), "word").filter(F.getbit("bits", bit) == 1).select(*rows.columns)


def confirmed(placed: DataFrame, rows: DataFrame, words: int, similar_pct: int) -> DataFrame:
    """Links ``a, b`` (digests) between the documents of each ``cluster, part, other`` of ``placed`` (and ``row_key, weight``), by their full sets."""
    def compare(table: pa.Table) -> pa.Table:
        # Copies of one text are most like that text, and it shares more than they do among themselves.
        texts = table.sort_by([("weight", "descending")]).column("text").to_pylist()
        a, b = similar_sets(texts, words, similar_pct)
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    # Repeated rows have one key.
    texts = mostly_wanted(rows.select("row_key", "text"), placed).dropDuplicates(["row_key"])
    return texts.join(placed, "row_key").groupBy("cluster", "part", "other").applyInArrow(compare, "a binary, b binary")


def inverted_lists(distinct: DataFrame) -> DataFrame:
    """``digest, m, lists, weight``: which of its ``m`` retained values a document shares, shortest list first, and the lists' total length."""
    values = distinct.select("digest", F.size("hashes").alias("m"), F.explode("hashes").alias("value"))
    own = F.sort_array(F.collect_list(F.struct("length", "value"))).alias("lists")
    # Counted where the values already are, so that they are shuffled once.
    shared = values.withColumn("length", F.count("*").over(Window.partitionBy("value"))).filter("length > 1")
    return shared.groupBy("digest", "m").agg(own, F.sum("length").alias("weight"))


def needed(similar_pct: int) -> Column:
    """How many of its ``m`` retained values a document has in common with any similar one."""
    exact = F.ceil(F.col("m") * similar_pct / 100)
    return F.when(F.col("m") < RETAINED * similar_pct // 100, exact).otherwise(F.least(exact, F.lit(least_shared(RETAINED, similar_pct))))


def clusters(members: DataFrame, shared: Column) -> DataFrame:
    """``node, root`` for the hashed digests of documents that may be similar, all that may be in one group having one root.

    If similar documents have at least ``shared`` of their ``m`` values in common, they meet in one of the
    ``m - shared + 1`` that the fewest documents have.  Values that no other document has count among those.
    """
    left = (F.size("lists") - shared + 1).cast("int")
    lists = members.filter(left > 0).select(F.xxhash64("digest").alias("a"), F.explode(F.slice("lists.value", F.lit(1), left)).alias("value"))
    return connected(lists.select("a", F.min("a").over(Window.partitionBy("value")).alias("b")))


def similar_groups(hashes: DataFrame, distinct: DataFrame, rows: DataFrame, words: int, similar_pct: int) -> DataFrame:
    """``node, root`` for the digests of all documents that have a similar one."""
    members = stored(inverted_lists(hashes).filter(F.size("lists") >= needed(similar_pct)))
    found = clusters(members, needed(similar_pct)).select(F.col("node").alias("key"), F.col("root").alias("cluster"))
    sized = (members.select("digest", "weight", F.xxhash64("digest").alias("key")).join(found, "key")
             .join(distinct.select("digest", "row_key", "n_shingles"), "digest"))
    parts = F.ceil(F.sum("n_shingles").over(Window.partitionBy("cluster")) / SHINGLES_AT_ONCE)
    dealt = sized.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("row_key"), "parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda i: (i != F.col("own")) | (F.col("parts") == 1))
    placed = dealt.select("cluster", "row_key", "weight", "own", F.explode(others).alias("with"))
    placed = stored(placed.select("cluster", "row_key", "weight", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other")))
    return connected(confirmed(placed, rows, words, similar_pct))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, similar_pct: int = 80) -> DataFrame:
    """``<id>, n_shingles, component_id, kept`` for each row.

    Two documents are linked if they share ``similar_pct`` percent of all shingles of ``words`` words that either has.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row that has it.  Texts without words
    (null, empty) are linked with nothing and kept.  A null id never names a group that has other ids.  Repeated rows are all
    returned; other columns are not.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    printed = stored(sketches(rows, words))
    some = printed.filter("n_shingles > 0")
    distinct = stored(some.groupBy("digest").agg(F.min("id").alias("first"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles")))
    hashes = some.groupBy("digest").agg(F.first("hashes").alias("hashes"))
    roots = stored(similar_groups(hashes, distinct, rows, words, similar_pct))
    members = distinct.select("digest", "first").join(roots.toDF("digest", "root"), "digest", "left")
    members = checkpointed(members.select("digest", "first", F.coalesce("root", "digest").alias("root")))
    named = members.join(members.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("digest", "component_id")
    out = printed.select("id", "n_shingles", "digest").join(checkpointed(named), "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
