"""Remove passages that repeat across a corpus, keeping their first occurrence.

Every text is cut into sentences, and every run of several consecutive sentences is hashed.
A hash that also stands in an earlier text (or earlier in the same one) marks its sentences as
repeated.  Repeated stretches are removed if they have enough words or consist of whole sentences.

A batch of texts sends one row per hash to the shuffle, the batch's first; later occurrences
are known repeats and travel under keys of their own.  A passage in a third of all texts is
therefore spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.llm.frames import by_size, checkpointed, free_name

#: Words without a sentence end after which a long sentence is cut.
LONGEST = 12

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTORS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, 2 * LONGEST + 1, dtype=np.uint64)


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``LONGEST`` consecutive values."""
    width = 1
    while width < LONGEST:
        step = min(width, LONGEST - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def sentences(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sentences of a UTF-8 text: hash, first byte and number of words of each.

    A sentence ends at a word that ends in ``.``, ``!`` or ``?``, or at the end of its line.  Where
    ``LONGEST`` words follow each other without such an end, the one of least hash ends a sentence
    too.  Cuts depend on the words around them alone, so a passage is cut alike wherever it stands,
    even in the middle of a sentence.
    """
    words = data.split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    letters = np.frombuffer(data, np.uint8)
    space = _SPACE[letters]
    begins = np.flatnonzero(~space & np.r_[True, space[:-1]])
    last = letters[np.flatnonzero(~space & np.r_[space[1:], True])]
    line = np.searchsorted(np.flatnonzero(letters == 10), begins)
    closing = (last == ord(".")) | (last == ord("!")) | (last == ord("?")) | np.r_[line[1:] != line[:-1], True]
    order = np.where(closing, np.uint64(0), hashes | np.uint64(1))
    if len(words) >= LONGEST:
        edge = np.zeros(LONGEST - 1, np.uint64)
        closing |= order == _sliding(np.r_[edge, _sliding(order, np.minimum), edge], np.maximum)
    first = np.r_[0, np.flatnonzero(closing)[:-1] + 1]
    sizes = np.diff(np.r_[first, len(words)])
    place = np.arange(len(words)) - np.repeat(first, sizes)
    return np.add.reduceat(hashes * _FACTORS[place % len(_FACTORS)], first), begins[first], sizes


def _run_hashes(text: str, run: int) -> np.ndarray:
    """A hash of each run of ``run`` consecutive sentences, white space aside."""
    single, _, _ = sentences(text.encode("utf-8", "surrogatepass"))
    hashes = np.zeros(max(len(single) - run + 1, 0), np.uint64)
    for k in range(run):
        hashes = (hashes ^ single[k:k + len(hashes)]) * _FACTORS[0]
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _merged(spans: np.ndarray) -> np.ndarray:
    """Sorted ``[start, end)`` rows with those that touch joined into one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[first, 0], reach[np.r_[np.flatnonzero(first)[1:] - 1, len(spans) - 1]]], axis=1)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3) -> DataFrame:
    """``row_key, spans``: the sentence ranges ``[start, end)`` that an earlier run repeats, where there are any.

    Texts are ordered by id (null first); ``row_key`` identifies a row by id and text, so repeated
    rows count as one text and do not remove each other.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for part in by_size(texts, 8_000_000):
                runs = [_run_hashes(t, run) for t in texts[part]]
                sizes = np.fromiter(map(len, runs), np.int64, len(runs))
                if not sizes.sum():
                    continue
                hashes = np.concatenate(runs).view(np.int64)
                row = np.repeat(np.arange(len(runs)), sizes)
                start = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                key, place = keys[part][row], places[part][row]
                order = np.lexsort((start, key, place, hashes))
                h, k, p, s = hashes[order], key[order], place[order], start[order]
                first = np.r_[True, h[1:] != h[:-1]]
                # A repeated row gives the same run at the same place of the same key: not a repeat.
                lead = np.maximum.accumulate(np.where(first, np.arange(len(h)), 0))
                again = ~first & ((k != k[lead]) | (s != s[lead]))
                known = _known_repeats(k[again], p[again], s[again], run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (
                        (h[first], known[0] ^ (known[2] << 40)), (np.zeros(first.sum(), bool), np.ones(len(known[0]), bool)),
                        (p[first], known[1]), (k[first], known[0]), (s[first].astype(np.int32), known[2].astype(np.int32)),
                        ((s[first] + run).astype(np.int32), known[3].astype(np.int32)))],
                    names=["key", "known", "place", "row_key", "start", "end"])

    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
                       F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1 << 63)).alias("place"), F.col(text_col).alias("text"))
    runs = rows.mapInArrow(hashed, "key bigint, known boolean, place bigint, row_key bigint, start int, end int")
    order = Window.partitionBy("known", "key").orderBy("place", "row_key", "start")
    repeats = runs.withColumn("rank", F.dense_rank().over(order)).filter("known or rank > 1")
    return repeats.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _known_repeats(key: np.ndarray, place: np.ndarray, start: np.ndarray, run: int) -> tuple[np.ndarray, ...]:
    """Repeats found within a batch as ``key, place, start, end``, runs that touch joined."""
    order = np.lexsort((start, key))
    key, place, start = key[order], place[order], start[order]
    if not len(key):
        return key, place, start, start
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (start[1:] > start[:-1] + run)])
    last = np.r_[first[1:] - 1, len(key) - 1]
    return key[first], place[first], start[first], start[last] + run


def _whole_sentences(data: bytes, begins: np.ndarray, start: int, end: int, run: int) -> list[tuple[int, int]]:
    """The parts of ``[start, end)`` with ``run`` sentences or more that were not cut by their content."""
    def cut(at: int) -> bool:
        before = data[begins[at - 1]:begins[at]] if 0 < at < len(begins) - 1 else b"."
        return b"\n" not in before and not before.rstrip().endswith((b".", b"!", b"?"))

    found, first = [], start
    for i in range(start, end + 1):
        if i == end or cut(i) or cut(i + 1):
            if i - first >= run:
                found.append((first, i))
            first = i + 1
    return found


def cut_spans(text: str, spans: list[tuple[int, int]], min_words: int, run: int = 3) -> tuple[str, int]:
    """``text`` without the sentences in ``spans``, and how many words went.

    Of stretches under ``min_words`` words only runs of whole sentences go.
    """
    data = text.encode("utf-8", "surrogatepass")
    _, begins, sizes = sentences(data)
    begins, words = np.r_[begins, len(data)], np.r_[0, np.cumsum(sizes)]
    out, at, gone = [], 0, 0
    for start, end in _merged(np.array(spans, np.int64)).tolist():
        long = words[end] - words[start] >= min_words
        for a, b in [(start, end)] if long else _whole_sentences(data, begins, start, end, run):
            out.append(data[at:begins[a]])
            at, gone = begins[b], gone + int(words[b] - words[a])
    return b"".join([*out, data[at:]]).decode("utf-8", "surrogatepass"), gone


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3, min_words: int = 25,
                   removed_col: str | None = None) -> DataFrame:
    """``docs`` without the passages that an earlier text, or an earlier part of the same text, has too.

    A passage is a stretch of sentences covered by repeated runs of ``run`` sentences.  It has
    ``min_words`` words or more, unless its sentences are whole, not cut by their content.  The order of texts is that of their integer ids.  Null and empty texts, and texts
    of fewer sentences than a run, do not change; repeated rows all keep their text.  ``removed_col``
    names an added column with the number of words removed.
    """
    key, spans = free_name(docs, "row_key"), free_name(docs, "repeated_spans")
    found = checkpointed(repeated_spans(docs, id_col, text_col, run)).select(F.col("row_key").alias(key), F.col("spans").alias(spans))
    marked = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col))).join(found, key, "left")

    @F.pandas_udf("text string, removed bigint")
    def cut(texts, lists):
        import pandas as pd
        rows = [(t, 0) if s is None or t is None else cut_spans(t, [(x["start"], x["end"]) for x in s], min_words, run)
                for t, s in zip(texts, lists)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    # Spark would otherwise cut every text again for a filter on the result, with twice as many Python workers.
    cut = cut.asNondeterministic()
    result = free_name(docs, "cut")
    done = marked.withColumn(result, cut(F.col(text_col), F.col(spans)))
    columns = [F.col(result)["text"].alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return done.select(*columns, *([F.col(result)["removed"].alias(removed_col)] if removed_col else []))
