"""Collocations: phrases whose words stand together more often than their parts would suggest.

A phrase can only be frequent if all phrases inside it are, so candidates grow word by word.  For
each length, tasks add up hashes of the phrases whose shorter phrases passed; hashes that reach the
least count are kept as bits of a filter of fixed size.  A collision can only add a candidate.

The texts are then read once more.  Each slice of them puts the candidates that it repeats into
double-array tries of bounded size.  All words start searches that advance together, one byte at a
time, and the accepting states they pass are counted.  Candidates that a slice has once need no search.
Counts of all slices add up to exact frequencies, phrase by phrase, so the number of scans doesn't
depend on how many phrases are frequent.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.llm.frames import by_size, checkpointed
from edpulse.llm.word_hashes import WORDS_AT_ONCE, extended, mixed, word_hashes

#: Characters of text handled together: while hashes are gathered, and for one trie.
TEXT_AT_ONCE, TRIE_TEXT = 2_000_000, 12_000_000

#: Bits of the filter of frequent phrases of one length (16 MB), and how many of them one group decides.
FILTER_BITS, BLOCK_BITS = 1 << 27, 1 << 16

#: Phrases in one trie, about, and different phrases whose counts one group adds up.
TRIE_PHRASES, GROUP_PHRASES = 300_000, 50_000

#: Hashes or states that a task gathers before it adds them up.
GATHERED = 1 << 21

_SPACE, _BREAK = 32, 10
_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_PLAIN = bytes(_BREAK if b in _BREAKS else _SPACE if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Words:
    """Texts of one language as bytes: words parted by one space, pieces by line breaks."""

    def __init__(self, texts: list[str]):
        data = np.frombuffer(b"\n" + "\n".join(texts).encode().translate(_PLAIN) + b"\n", np.uint8)
        blank = data == _SPACE
        data = data[~(blank & np.r_[False, (blank | (data == _BREAK))[:-1]])]
        self.data = data = data[~((data == _SPACE) & np.r_[data[1:] == _BREAK, False])]
        apart = (data == _SPACE) | (data == _BREAK)
        self.starts = np.flatnonzero(~apart[1:] & apart[:-1]) + 1
        self.ends = np.flatnonzero(apart[1:] & ~apart[:-1]) + 1
        self.joined = data[self.ends] == _SPACE

    def keys(self, lang: str, filters: list[np.ndarray], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``length`` words: first words and keys of the phrases whose shorter phrases pass ``filters``."""
        words = word_hashes(self.data, self.starts, self.ends)
        first, keys = np.arange(len(words)), mixed(words + np.uint64(xxhash.xxh64_intdigest(lang.encode(), 2)))
        yield first, keys
        for n in range(1, length):
            passed = np.zeros(len(words) + 1, bool)
            passed[first] = passes(filters[n - 1], keys)
            more = passed[first] & passed[first + 1] & self.joined[np.minimum(first + n - 1, len(words) - 1)]
            first, keys = first[more], keys[more]
            keys = extended(keys, words[first + n])
            yield first, keys


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each key, which its upper bits tell."""
    at = keys // np.uint64((1 << 64) // FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _by_language(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for part in by_size(texts, size):
            own: dict[str, list[str]] = {}
            for lang, text in zip(langs[part], texts[part]):
                own.setdefault(lang, []).append(text)
            yield from ((lang, Words(group)) for lang, group in own.items())


def _added_up(found: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different values and how often they come, for pieces of bounded size."""
    held, size = [], 0
    for values in found:
        held.append(values)
        size += len(values)
        if size >= GATHERED:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


def _cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each edge and the next."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def frequent_filter(texts: DataFrame, filters: list, length: int, min_count: int) -> np.ndarray:
    """Bits of the phrases of ``length`` words that may come ``min_count`` times."""
    # More than the least count need not be told apart, so most counts take one byte.
    small = np.min_scalar_type(min_count)
    width = np.uint64((1 << 64) // FILTER_BITS * BLOCK_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in filters]
        last = ([*words.keys(lang, known, length)][-1][1] for lang, words in _by_language(batches, TEXT_AT_ONCE))
        for keys, counts in _added_up(last):
            block = (keys // width).astype(np.int32)
            first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            edges = np.r_[first, len(keys)]
            # 32 bits below those of the block: the upper half is the place in it, the rest tells most phrases apart.
            rest = (keys % width // (width >> np.uint64(32))).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(block[first]), _cut(rest, edges), _cut(np.minimum(counts, min_count).astype(small), edges)],
                                             names=["block", "keys", "n"])

    def add(group: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("keys", np.uint32), ("n", small)))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        frequent = keys[first[np.add.reduceat(n[order], first, dtype=np.int64) >= min_count]]
        bits = np.zeros(BLOCK_BITS, bool)
        bits[frequent >> 16] = True
        return pa.table({"block": group["block"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    sums = texts.mapInArrow(run, "block int, keys binary, n binary").groupBy("block").applyInArrow(add, "block int, bits binary")
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    # At most FILTER_BITS bits in all.
    for block, bits in sums.collect():
        out[block * len(bits):(block + 1) * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def candidates(words: Words, lang: str, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last words of the different phrases that pass, and whether each comes more than once."""
    found = []
    for n, (first, keys) in enumerate(words.keys(lang, filters, len(filters))):
        passed = passes(filters[n], keys)
        _, place, times = np.unique(keys[passed], return_index=True, return_counts=True)
        start = first[passed][place]
        found.append((start, start + n, times > 1))
    start, last, repeated = map(np.concatenate, zip(*found))
    return start, last, repeated


def counted(words: Words, lang: str, filters: list[np.ndarray]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Phrases that pass and how often they come; the empty phrase stands for every word."""
    start, last, repeated = candidates(words, lang, filters)
    data = words.data.tobytes()

    def spelled_out(which: np.ndarray) -> list[bytes]:
        return [data[a:b] for a, b in zip(words.starts[start[which]].tolist(), words.ends[last[which]].tolist())]

    yield [b"", *spelled_out(~repeated)], np.r_[len(words.starts), np.ones((~repeated).sum(), np.int64)]
    # All phrases that begin with one word are in one trie, so a search needs only that.
    tries = -(-int(repeated.sum()) // TRIE_PHRASES)
    _, keys = next(words.keys(lang, filters, 1))
    own = np.where(passes(filters[0], keys), keys % np.uint64(max(tries, 1)), tries).astype(np.int64)
    for number in range(tries):
        trie = build_trie(spelled_out(repeated & (own[start] == number)))
        for states, counts in _added_up(accepted(trie, words.data, words.starts[own == number])):
            yield spelled(trie, states), counts


def build_trie(phrases: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A double-array trie: from state ``s``, byte ``b`` leads to ``base[s] + b + 1`` if ``check`` there is ``s``.

    Code 0 leads to the accepting state of a phrase.  State 0 is the start.
    """
    phrases = sorted(set(phrases))
    size = np.fromiter(map(len, phrases), np.int64, len(phrases))
    data, offset = np.frombuffer(b"".join(phrases), np.uint8), np.cumsum(size) - size
    base, check, top = np.zeros(1 << 16, np.int32), np.full(1 << 16, -1, np.int32), 258
    check[0] = 0
    state, active, depth, random = np.zeros(len(phrases), np.int64), np.arange(len(phrases)), 0, np.random.default_rng(1)
    while len(active):
        code = np.zeros(len(active), np.int64)
        more = size[active] > depth
        code[more] = data[offset[active[more]] + depth].astype(np.int64) + 1
        # Phrases are sorted, so those of one child lie together.
        new = np.r_[True, (np.diff(state[active]) != 0) | (np.diff(code) != 0)]
        parent, label = state[active][new], code[new]
        first = np.flatnonzero(np.r_[True, np.diff(parent) != 0])
        children = np.diff(np.r_[first, len(parent)])
        owner = np.repeat(np.arange(len(first)), children)
        place = np.full(len(first), -1, np.int64)
        wide = children >= 8
        need = top + 258 * int(wide.sum()) + 4 * len(parent) + 600
        if need > len(base):
            base = np.r_[base, np.zeros(need, np.int32)]
            check = np.r_[check, np.full(need, -1, np.int32)]
        place[wide] = top + 258 * np.arange(wide.sum())
        top += 258 * int(wide.sum())
        slots = place[owner] + label
        check[slots[wide[owner]]] = parent[wide[owner]]
        # Where many states are needed, gaps are filled first.
        low = 258 if len(parent) > top // 256 else top
        lost = ~wide & (children > 1)
        left = np.flatnonzero(lost)
        while len(left):
            mine = lost[owner]
            free = np.flatnonzero(check[low:top + 4 * len(left)] < 0) + low
            place[left] = free[random.integers(0, len(free), len(left))] - label[first[left]]
            slots = place[owner[mine]] + label[mine]
            good = check[slots] < 0
            # Of several owners that want a state, one gets it.
            check[slots[good]] = -2 - owner[mine][good]
            good &= check[slots] == -2 - owner[mine]
            lost[left] = False
            lost[owner[mine][~good]] = True
            check[slots[check[slots] < -1]] = -1
            won = ~lost[owner[mine]]
            check[slots[won]] = parent[mine][won]
            top = max(top, int(slots[won].max(initial=0)) + 1)
            left = np.flatnonzero(lost)
        single = np.flatnonzero(children == 1)
        if len(single):
            free = np.flatnonzero(check[low:top + len(single)] < 0)[:len(single)] + low
            place[single] = free - label[first[single]]
            check[free] = parent[first[single]]
            top = max(top, int(free[-1]) + 1)
        base[parent[first]] = place
        state[active] = (place[owner] + label)[np.cumsum(new) - 1]
        active, depth = active[more], depth + 1
    return base[:top + 258].copy(), check[:top + 258].copy()


def accepted(trie: tuple[np.ndarray, np.ndarray], data: np.ndarray, begins: np.ndarray) -> Iterator[np.ndarray]:
    """The accepting states that searches from all places ``begins`` pass."""
    base, check = trie
    for i in range(0, len(begins), WORDS_AT_ONCE):
        at = begins[i:i + WORDS_AT_ONCE]
        state = np.zeros(len(at), np.int32)
        while len(at):
            byte, target = data[at], base[state]
            ends = np.flatnonzero((byte == _SPACE) | (byte == _BREAK))
            done = target[ends]
            yield done[check[done] == state[ends]]
            target = target + byte + np.int32(1)
            on = np.flatnonzero((check[target] == state) & (byte != _BREAK))
            at, state = at[on] + 1, target[on]


def spelled(trie: tuple[np.ndarray, np.ndarray], states: np.ndarray) -> list[bytes]:
    """The phrases of accepting states, read from the end to the start."""
    base, check = trie
    rows, state, found = np.arange(len(states)), check[states], []
    size = np.zeros(len(states), np.int64)
    while len(rows := rows[state != 0]):
        state = state[state != 0]
        before = check[state]
        found.append((rows, (state - base[before] - 1).astype(np.uint8)))
        size[rows] += 1
        state = before
    ends, data = np.cumsum(size), np.zeros(size.sum(), np.uint8)
    for back, (row, byte) in enumerate(found):
        data[ends[row] - 1 - back] = byte
    text = data.tobytes()
    return [text[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]


def exact_counts(texts: DataFrame, filters: list, groups: int) -> DataFrame:
    """``lang, phrase, f``: how often each candidate comes; the empty phrase has its language's number of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in filters]
        for lang, words in _by_language(batches, TRIE_TEXT):
            yield from (packed(lang, phrases, counts) for phrases, counts in counted(words, lang, known))

    def packed(lang: str, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
        # Sorted phrases of one group take a third of the space that rows of their own would.
        group = np.fromiter(map(zlib.crc32, phrases), np.int64, len(phrases)) % groups
        order = pc.sort_indices(pa.array(phrases, pa.binary())).to_numpy()
        order = order[np.argsort(group[order], kind="stable")]
        group = group[order]
        edges = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)]
        texts = [zlib.compress(b"\n".join([phrases[i] for i in order[a:b].tolist()]), 1) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(group[edges[:-1]]), pa.repeat(lang, len(texts)), pa.array(texts, pa.binary()),
                                           _cut(counts[order].astype(np.int64), edges)], names=["group", "lang", "phrases", "n"])

    def add(group: pa.Table) -> pa.Table:
        parts = []
        for lang, phrases, n in zip(*(group[c].to_pylist() for c in ("lang", "phrases", "n"))):
            own = pa.array(zlib.decompress(phrases).split(b"\n"), pa.binary())
            parts.append(pa.table({"lang": pa.repeat(lang, len(own)).dictionary_encode(), "phrase": own, "n": np.frombuffer(n, np.int64)}))
        sums = pa.concat_tables(parts).unify_dictionaries().group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        return pa.table({"lang": sums["lang"].cast(pa.string()), "phrase": sums["phrase"].cast(pa.string()), "f": sums["n_sum"]})

    found = texts.mapInArrow(count, "group bigint, lang string, phrases binary, n binary")
    return found.groupBy("group").applyInArrow(add, "lang string, phrase string, f bigint")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
                 absorbed_pct: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` for the best phrases of 2 to ``max_words`` words of each language.

    A-Z are lower-cased; phrases never cross ``. , ; : ! ?`` or a line break.  ``a`` is the phrase's frequency, ``l``
    and ``r`` are those of its two parts at the cut with the lowest score, ``floor(1000000 * a * a / (l * r))``, and ``n``
    is the number of words of the language.  Phrases that come fewer than ``min_count`` times are left out, and so are those
    of which a longer candidate covers ``absorbed_pct`` percent or more.  Ties in score go to the higher ``a``, then to the
    phrase that sorts first.

    A null text has no words, a null language is ``und``, repeated rows count each time, and a table without frequent
    phrases gives an empty result.  Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    filters, found = [], 0
    for length in range(1, max_words + 1):
        bits = frequent_filter(texts, filters, length, min_count)
        found += int(np.bitwise_count(bits).sum())
        filters.append(docs.sparkSession.sparkContext.broadcast(bits))
    counts = exact_counts(texts, filters, max(64, found // GROUP_PHRASES))
    # All parts of a frequent phrase are frequent too.
    return rank_phrases(checkpointed(counts.filter((F.col("f") >= min_count) | (F.col("phrase") == ""))), min_count, absorbed_pct, top)


def rank_phrases(counts: DataFrame, min_count: int, absorbed_pct: int, top: int) -> DataFrame:
    """Score, thin out and rank phrases by ``counts`` (``lang, phrase, f``), which also holds their parts."""
    exact: Callable[[str], Column] = lambda c: F.col(c).cast("decimal(38,0)")
    n = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")
    frequent = counts.filter((F.col("f") >= min_count) & F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), words.alias("w"))
    cuts = F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda i: F.struct(
        i.alias("k"), _joined(F.slice("w", F.lit(1), i)).alias("left"), _joined(F.slice("w", i + 1, F.size("w"))).alias("right")))
    cut = frequent.select("lang", "phrase", "a", F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cut = cut.withColumn("up", exact("a") * exact("a") * 1_000_000).withColumn("down", exact("l") * exact("r"))
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r"))
    scored = cut.groupBy("lang", "phrase", "a").agg(lowest.alias("cut"))

    size = F.size("w")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda long: F.transform(
        F.sequence(F.lit(1), size - long + 1), lambda start: _joined(F.slice("w", start, long)))))
    covered = (frequent.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_pct * F.col("a"))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return best.join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
