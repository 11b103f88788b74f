"""Short codes for vectors: product quantisation with codebooks that are searched by Orchard's method.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest entry of
its codebook.  For every entry a list of all others, sorted by distance, is kept.  A search walks
the list of the best entry so far, jumps to the list of any better entry it meets, marks what it has
seen, and stops where the list is further away than twice the current distance: by the triangle
inequality nothing behind that point can be nearer.

Components are whole numbers, so codes and errors don't depend on how the rows are partitioned.
Only codebooks, whose size is fixed by the parameters, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edpulse.llm.frames import checkpointed

#: Rows searched together, and entries of a list looked at in one step.
ROWS_AT_ONCE, LOOK_AHEAD = 4096, 16

#: Below this size of components and length of parts, squared distances are exact in floating point.
_SMALL, _SHORT = 1 << 20, 1 << 10

#: Sums travel as digits of this many bits, so that they are exact at any size.
_DIGIT = 40


def _numbers(values: np.ndarray) -> np.ndarray:
    """Whole numbers as floats if squared distances are exact in those, else as Python's integers."""
    if values.shape[-1] <= _SHORT and (not values.size or np.abs(values).max() < _SMALL):
        return values.astype(np.float64)
    return np.array([int(v) for v in values.ravel()], object).reshape(values.shape)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def neighbour_lists(book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of ``book``: all entries by distance from it, and their squared distances."""
    apart = np.stack([_squared(book, entry) for entry in book])
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, 1)


def nearest_entries(rows: np.ndarray, book: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of ``book`` to each row (ties: the lower number), its squared distance, and how many
    distances were computed."""
    order, apart = lists
    size = len(book)
    # The search starts at the nearest of a few entries.
    some = np.arange(0, size, -(-size // LOOK_AHEAD))
    lengths = np.stack([_squared(rows, book[i]) for i in some], 1)
    nearest = lengths.argmin(1)
    best, distance = some[nearest], lengths[np.arange(len(rows)), nearest]
    seen = np.zeros((len(rows), size), bool)
    seen[:, some] = True
    place, active, measured = np.zeros(len(rows), np.int64), np.arange(len(rows)), lengths.size
    while len(active):
        at = place[active, None] + np.arange(LOOK_AHEAD)
        inside, at = at < size, np.minimum(at, size - 1)
        entry = order[best[active, None], at]
        inside &= (apart[best[active, None], at] <= 4 * distance[active, None]).astype(bool)
        row, column = np.nonzero(inside & ~seen[active[:, None], entry])
        found, target = entry[row, column], active[row]
        measured += len(found)
        seen[target, found] = True
        lengths = _squared(rows[target], book[found])
        better = (lengths < distance[target]) | ((lengths == distance[target]) & (found < best[target]))
        target, found, lengths = target[better], found[better], lengths[better]
        # Of several better entries of a row, the nearest and then the lowest is written last.
        last = np.argsort(-found, kind="stable")
        last = last[np.argsort(-lengths[last], kind="stable")]
        best[target[last]], distance[target[last]] = found[last], lengths[last]
        place[active] += LOOK_AHEAD
        place[target] = 0
        active = active[inside[:, -1] | (place[active] == 0)]
    return best, distance, measured


def _cut(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers: row, part, position within the part."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(column), parts, -1)


def _assign(column: pa.Array, books: list[np.ndarray], lists: list, scale: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of rows and part: the slice's start, the part, its vectors, their entries and squared distances."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        cut = _cut(column.slice(start, ROWS_AT_ONCE), len(books), scale)
        for part, book in enumerate(books):
            rows = _numbers(cut[:, part])
            if rows.dtype != book.dtype:
                rows, book = rows.astype(object), book.astype(object)
            yield start, part, rows, *nearest_entries(rows, book, lists[part])[:2]


def _sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], scale: int) -> Iterator[pa.RecordBatch]:
    """Per part, entry and position the sum of the vectors given to that entry, in digits; position -1 holds their number."""
    lists = [neighbour_lists(book) for book in books]
    total: dict[tuple[int, int], list] = {}
    for batch in batches:
        for _, part, rows, best, _ in _assign(batch.column(0), books, lists, scale):
            order = np.argsort(best, kind="stable")
            entries, first, count = np.unique(best[order], return_index=True, return_counts=True)
            for entry, n, row in zip(entries.tolist(), count.tolist(), np.add.reduceat(rows[order], first) if len(first) else ()):
                before = total.get((part, entry))
                both = [n, *map(int, row.tolist())]
                total[part, entry] = both if before is None else [x + y for x, y in zip(before, both)]
    out = []
    for (part, entry), values in total.items():
        for position, value in enumerate(values, -1):
            sign, value, digit = (-1 if value < 0 else 1), abs(value), 0
            while value or not digit:
                out.append((part, entry, position, digit, sign * (value & ((1 << _DIGIT) - 1))))
                value, digit = value >> _DIGIT, digit + 1
    names = ["part", "entry", "position", "digit", "value"]
    yield pa.RecordBatch.from_arrays([pa.array(np.array([x[i] for x in out], np.int64)) for i in range(5)], names=names)


def train_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int, rounds: int, scale: int) -> list[np.ndarray]:
    """Codebooks that start as the ``entries`` rows with the smallest ids and move to the floor of their vectors' mean."""
    first = vectors.filter(F.col(id_col).isNotNull()).orderBy(id_col, vector_col).limit(entries).select(vector_col).toArrow()
    cut = _cut(first.column(0).combine_chunks(), parts, scale)
    books = [_numbers(cut[:, part]) for part in range(parts)]
    for _ in range(rounds):
        sums = (vectors.select(vector_col)
                .mapInArrow(lambda batches, books=books: _sums(batches, books, scale),
                            "part bigint, entry bigint, position bigint, digit bigint, value bigint")
                .groupBy("part", "entry", "position", "digit").agg(F.sum("value")))
        # As many rows as the codebooks have numbers.
        exact: dict[tuple[int, int], dict[int, int]] = {}
        for part, entry, position, digit, value in sums.collect():
            row = exact.setdefault((part, entry), {})
            row[position] = row.get(position, 0) + (value << (_DIGIT * digit))
        books = [book.astype(object) for book in books]
        for (part, entry), row in exact.items():
            books[part][entry] = [row[i] // row[-1] for i in range(books[part].shape[1])]
        books = [_numbers(book) for book in books]
    return books


def books_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(v) for book in books for v in map(int, book.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """``<id>, code, error, label_error, codebooks_sha256`` for each usable row.

    Components become ``floor(scale * x)``.  ``code`` has two hex digits per part, ``error`` is the squared
    distance between the vector and its entries, and ``label_error`` is its sum over all rows of the same
    label, null being one; either is null if it passes 64 bits.

    Left out are vectors that are null or empty, hold null or non-finite components, can't be cut into
    equal parts, or differ in length from the usable row with the smallest id.  Repeated rows are all
    coded, and a row without an id is coded but never starts a codebook.  An empty table, or one without ids,
    gives an empty result.  Other columns are not returned.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits per part, so a codebook has 1 to 256 entries")
    spark, size = vectors.sparkSession, F.size(vector_col)
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")))
    usable = vectors.filter((size > 0) & (size % parts == 0) & F.coalesce(sound, F.lit(False)))
    usable = checkpointed(usable.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")))
    width = usable.filter("id IS NOT NULL").agg(F.min(F.struct("id", F.size("vector").alias("width")))["width"]).first()[0]
    kinds = usable.schema
    names = {"id": id_col, "code": "code", "error": "error", "label_error": "label_error", "digest": "codebooks_sha256"}
    if width is None:
        return spark.createDataFrame([], T.StructType([
            T.StructField(id_col, kinds["id"].dataType), T.StructField("code", T.StringType()), T.StructField("error", T.LongType()),
            T.StructField("label_error", T.LongType()), T.StructField("codebooks_sha256", T.StringType())]))
    usable = usable.filter(F.size("vector") == width)
    books = train_codebooks(usable, "id", "vector", parts, entries, rounds, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [neighbour_lists(book) for book in books]
        for batch in batches:
            codes, errors = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, object)
            for start, part, _, best, distance in _assign(batch.column(2), books, lists, scale):
                codes[start:start + len(best), part] = best
                errors[start:start + len(best)] += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                 pa.array([int(e) if e < 1 << 63 else None for e in errors.tolist()], pa.int64())], names=["id", "label", "code", "error"])

    schema = T.StructType([kinds["id"], kinds["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    coded = checkpointed(usable.select("id", "label", "vector").mapInArrow(run, schema))
    whole = F.when(F.count("error") == F.count("*"), F.sum(F.col("error").cast("decimal(38,0)")))
    # A bigint if it fits: casts of larger decimals give null.
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(whole.try_cast("bigint").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).withColumn("digest", F.lit(books_digest(books)))
            .select(*[F.col(c).alias(name) for c, name in names.items()]))
