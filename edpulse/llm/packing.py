"""Pack tokenized documents into training sequences of a fixed length with little padding.

Documents keep their order and form one long line of tokens.  Dynamic programming chooses where
to cut it into windows: at ends of documents for free, at ends of sentences for a small penalty,
and inside sentences for a larger one, so that penalties plus padding are smallest.  The
best start of each window comes from a monotone queue, so the time grows with the number of
possible cuts only.

Each task packs its own part of the table as a stream.  Nothing is shuffled, and a task holds a
few hundred sequences at a time.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.llm.word_tokens import WordEncoder

#: Penalties in tokens of padding: a cut after a sentence, and one inside a sentence.
SENTENCE_CUT, INNER_CUT = 1, 4

#: Tokens of a document for each possible cut.
SPACING = 8

#: Sequences that are planned together.
PLANNED = 256


def document_cuts(ids: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document may be cut, and each cut's penalty.

    There is one cut in each stretch of ``SPACING`` tokens: after a sentence if one ends there, else
    at the end of the stretch.  The last cut is the document's end.
    """
    count = (len(ids) - 1) // SPACING + 1
    at, cost = np.arange(1, count + 1) * SPACING, np.full(count, INNER_CUT)
    ends = np.flatnonzero(sentence_end[ids[:-1]]) + 1
    at[(ends - 1) // SPACING], cost[(ends - 1) // SPACING] = ends, SENTENCE_CUT
    at[-1], cost[-1] = len(ids), 0
    return at, cost


def plan_windows(cuts: list[int], costs: list[int], room: int) -> list[int]:
    """Positions of ``cuts`` (ascending, the first is the start) at which windows of up to ``room`` tokens end.

    The sum of padding and penalties is the least possible.  Neighbouring cuts must lie within ``room``.
    """
    total, came_from = [0] * len(cuts), [0] * len(cuts)
    queue, head = [0], 0
    for j in range(1, len(cuts)):
        low = cuts[j] - room
        while cuts[queue[head]] < low:
            head += 1
        came_from[j] = best = queue[head]
        # Padding sums to windows x room less all tokens, so each window counts as its whole room.
        total[j] = value = total[best] + room + costs[j]
        while len(queue) > head and total[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    ends, j = [], len(cuts) - 1
    while j:
        ends.append(j)
        j = came_from[j]
    return ends[::-1]


def short_tail(length: int, room: int) -> list[int]:
    """Lengths for the last tokens of a task: powers of two need no padding, but each cut costs."""
    parts, padding = [], room - length
    while padding and length & (length - 1) and padding > INNER_CUT:
        part = 1 << length.bit_length() - 1
        parts.append(part)
        length -= part
        padding = room - length
    return [*parts, length] if length else parts


class _Packer:
    """The line of tokens of one task, from the first document that is not wholly packed."""

    def __init__(self, room: int, first_sequence: int, with_ids: bool):
        self.room, self.sequence, self.with_ids = room, first_sequence, with_ids
        self.documents: list[tuple[object, bytes, int]] = []  # id, ids, place of its start
        self.cuts, self.costs, self.end = [0], [0], 0

    def add(self, document, ids: bytes, at: np.ndarray, cost: np.ndarray) -> None:
        self.documents.append((document, ids, self.end))
        self.cuts += (at + self.end).tolist()
        self.costs += cost.tolist()
        self.end = self.cuts[-1]

    def windows(self, last: bool) -> list[tuple]:
        """Pieces of all windows that later documents can't change; all windows if these are the last."""
        ends = [self.cuts[j] for j in plan_windows(self.cuts, self.costs, self.room)]
        start = self.cuts[0]
        if last and ends:
            begin = ends[-2] if len(ends) > 1 else start
            ends[-1:] = (begin + np.cumsum(short_tail(ends[-1] - begin, self.room))).tolist()
        elif not last:
            ends = ends[:-8]
        pieces, k = [], 0
        for end in ends:
            at = start
            while at < end:
                while self.documents[k][2] + len(self.documents[k][1]) // 4 <= at:
                    k += 1
                document, ids, place = self.documents[k]
                stop = min(end, place + len(ids) // 4)
                part = memoryview(ids)[4 * (at - place):4 * (stop - place)]
                pieces.append((document, at - place, stop - at, zlib.crc32(part), len(ids) // 4, self.sequence, at - start,
                               *([np.frombuffer(part, "<i4")] if self.with_ids else [])))
                at = stop
            start, self.sequence = end, self.sequence + 1
        if not last:
            self.documents = [d for d in self.documents[k:] if d[2] + len(d[1]) // 4 > start]
            at = bisect_left(self.cuts, start)
            self.cuts, self.costs = self.cuts[at:], self.costs[at:]
        return pieces


def pack(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         room: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: ``<id>, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Each document is its token ids and ``end_id``; null and empty texts are ``end_id`` alone.  ``start`` counts
    the document's ids before the piece and ``offset`` those before it in its sequence.  Every id lies in
    exactly one piece; ``with_ids`` adds them as the array ``ids``.  Repeated rows are packed one by one; other columns are not returned.  Documents
    keep the order of ``docs`` within each of its partitions; sequence ids are unique, not gapless.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    schema += ", ids array<int>" if with_ids else ""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        sentence_end = np.zeros(1 << 16, bool)
        sentence_end[encoder.sentence_ends] = True
        packer, end = _Packer(room, TaskContext.get().partitionId() << 32, with_ids), np.array([end_id], "<u4").tobytes()
        types = [None, *[pa.int64()] * 6, pa.list_(pa.int32())]

        def rows(last: bool) -> pa.RecordBatch:
            columns = list(zip(*packer.windows(last))) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, types)], names=names)

        for batch in batches:
            types[0] = batch.column(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                packer.add(document, ids, *document_cuts(np.frombuffer(ids, "<u4"), sentence_end))
                if packer.end - packer.cuts[0] >= PLANNED * room:
                    yield rows(last=False)
        if packer.end > packer.cuts[0]:
            yield rows(last=True)

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))
