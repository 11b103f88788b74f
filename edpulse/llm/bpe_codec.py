"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

Texts are cut into blocks.  Each block keeps its documents as positions in a list of its own
distinct words, and sends the words, not their occurrences, to tasks that share out all words by
hash.  There each distinct word is encoded once, however many blocks have it.  The ids go back to
the blocks, which put them in place by position.  Decoding looks ids up in the table of pieces.
Lists and positions travel compressed.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.llm.frames import by_size
from edpulse.llm.word_tokens import byte_of_symbol

#: Characters in a block, and distinct words that an encoding task remembers.
BLOCK_CHARS, REMEMBERED = 8_000_000, 500_000

#: How byte-level vocabularies split text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Vocabulary:
    """Pieces and ids of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        symbol = byte_of_symbol()
        ranks = {bytes(symbol[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in self.special}
        self._merge = tiktoken.Encoding("bytes", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.pieces = {i: piece for piece, i in ranks.items()} | {i: text.encode() for text, i in self.special.items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def split(self, text: str) -> list[str]:
        """The words of a text, blanks included; special tokens are words of their own."""
        if self._special is None or not self._special.search(text):
            return WORD.findall(text)
        parts = self._special.split(text)
        return [w for part in parts for w in ([part] if part in self.special else WORD.findall(part))]

    def encode_word(self, word: str) -> list[int]:
        return [self.special[word]] if word in self.special else self._merge(word.encode("utf-8", "replace"))


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, lower halves first: the upper halves are mostly zero."""
    halves = numbers.astype("<u4").view("<u2")
    return zstandard.compress(halves[::2].tobytes() + halves[1::2].tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.decompress(data), "<u2")
    half = len(halves) // 2
    return halves[:half].astype(np.uint32) | halves[half:].astype(np.uint32) << 16


def encode(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, ids`` for each row: the whole text's token ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Special tokens written out in a text become their own id.
    Repeated rows are encoded alike; other columns are not returned.  ``path`` is a byte-level tokenizer
    file and defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"slot bigint, part int, id {kind}, data binary"

    def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), id_type, pa.binary()))],
                                          names=["slot", "part", "id", "data"])

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents (part -1) under their block's slot, and word lists (part is the share) under their share's."""
        vocabulary, numbers = Vocabulary(path), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for part in by_size(texts, BLOCK_CHARS):
                block, place = next(numbers), {}
                codes = [np.array([place.setdefault(w, len(place)) for w in vocabulary.split(t)], np.int64) for t in texts[part]]
                share_of = np.array([zlib.crc32(w.encode("utf-8", "replace")) % shares for w in place], np.int64)
                # Words are numbered anew, share by share, so that the answers only need to be strung together.
                order = np.argsort(share_of, kind="stable")
                number = np.empty(len(order), np.int64)
                number[order] = np.arange(len(order))
                rows = [(block, -1, document, _packed(number[c])) for document, c in zip(ids[part], codes)]
                words, ends = list(place), np.searchsorted(share_of[order], np.arange(shares + 1))
                for share in np.unique(share_of).tolist():
                    own = [words[i] for i in order[ends[share]:ends[share + 1]]]
                    # The data begins with the block to answer to.
                    rows.append((-1 - share, share, None, block.to_bytes(8, "little") + zstandard.compress(json.dumps(own).encode(), 3)))
                yield batch_of(rows, batch.column(0).type)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each word list, the ids of its words, under the slot of the block that sent it."""
        vocabulary, known = Vocabulary(path), {}
        for batch in batches:
            rows = []
            for part, data in zip(batch.column(1).to_pylist(), batch.column(3)):
                if part < 0:
                    continue
                data = data.as_py()
                words = json.loads(zstandard.decompress(data[8:]))
                if len(known) > REMEMBERED:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = vocabulary.encode_word(word)
                found = [known[w] for w in words]
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                flat = np.fromiter((i for ids in found for i in ids), np.int64, sizes.sum())
                rows.append((int.from_bytes(data[:8], "little"), part, None, _packed(np.r_[len(found), sizes, flat])))
            yield batch_of(rows, batch.column(2).type)

    def joined(documents: pa.Table, answers: pa.Table) -> pa.Table:
        """Ids put in the places of their words, for one block."""
        sizes, flat = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for _, data in sorted(zip(answers.column("part").to_pylist(), answers.column("data").to_pylist())):
            found = _unpacked(data)
            sizes.append(found[1:1 + found[0]].astype(np.int64))
            flat.append(found[1 + found[0]:])
        sizes, flat = np.concatenate(sizes), np.concatenate(flat)
        starts = np.cumsum(sizes) - sizes
        kept = documents.filter(pa.compute.equal(documents.column("part"), -1))
        ids = []
        for data in kept.column("data").to_pylist():
            words = _unpacked(data)
            long = sizes[words]
            ids.append(flat[np.arange(long.sum()) + np.repeat(starts[words] - np.cumsum(long) + long, long)].astype("<u4").tobytes())
        return pa.table({"id": kept.column("id"), "ids": pa.array(ids, pa.binary())})

    # Both sides read the same exchange, so texts are split once and documents move once.
    split = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .mapInArrow(by_block, schema).repartition("slot"))
    answers = split.mapInArrow(encoded, schema)
    return (split.groupBy("slot").cogroup(answers.groupBy("slot"))
            .applyInArrow(joined, f"id {kind}, ids binary").withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, path: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the ids replaced by their text, special tokens written out; null ids give null.

    Bytes that are not UTF-8 become replacement characters, as ids cut within a character do.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    others = [c for c in encoded.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = Vocabulary(path).pieces.__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(piece, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*others, text_col])

    narrow = encoded.select(*others, ids_col)
    return narrow.mapInArrow(run, narrow.drop(ids_col).withColumn(text_col, F.lit("")).schema)
