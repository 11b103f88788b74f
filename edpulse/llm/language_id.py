"""Language of text that may switch between languages, by a linear-chain conditional random field.

Every word gets scores from the letter groups at its ends (affixes), those inside it
(n-grams) and, if it is frequent, from itself (lexicon).  Learned transitions say how likely a
language is to follow another.  Forward-backward then gives each word's probabilities, and their mean
is the document's.  Words are labelled in chains of bounded length, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.llm.frames import by_size, free_name

#: Words in a chain, hash buckets of letter groups, and words in the lexicon.
CHAIN, BUCKETS, LEXICON = 128, 1 << 16, 2000

_PRIME = 0x01000193


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """The words of some texts: letter-group buckets, where each word's groups begin, word hashes, and words per text."""

    groups: np.ndarray
    affixes: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def split_words(texts: list[str]) -> Words:
    """All runs of letters of ``texts`` in lower case, with their features, without a loop over words."""
    lowered = [t.lower() for t in texts]
    joined = "".join([" " + t + " " for t in lowered]) + "  "
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.where(_letters()[codes], codes, 32)
    inside = codes != 32
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    last = np.flatnonzero(inside[:-1] & ~inside[1:])
    # Groups of three code points that touch a letter in their middle, word ends as blanks.
    mixed = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * _PRIME
    middle = inside[1:-1]
    groups = ((mixed ^ mixed >> 15) % BUCKETS)[middle]
    starts = (np.cumsum(middle) - 1)[first - 1]

    def affix(a: np.ndarray, b: np.ndarray, c: np.ndarray, salt: int) -> np.ndarray:
        value = ((a * 8191 + b) * 8191 + c + salt) * _PRIME
        return (value ^ value >> 13) % BUCKETS + BUCKETS

    heads = affix(codes[first], codes[first + 1], np.where(codes[first + 1] == 32, 32, codes[first + 2]), 1)
    tails = affix(codes[last], codes[last - 1], np.where(codes[last - 1] == 32, 32, codes[last - 2]), 2)
    place = np.arange(len(codes)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(codes)]))
    hashes = np.add.reduceat(np.where(inside, (codes + 7919) * (place * 2 + 1) ** 3 * _PRIME, 0), first) if len(first) else first
    ends = np.cumsum([len(t) + 2 for t in lowered])
    per_text = np.diff(np.r_[0, np.searchsorted(first, ends)])
    return Words(groups, np.stack([heads, tails], axis=1), starts, hashes, per_text)


@dataclass
class Model:
    """Weights of a fitted field; ``emission`` has the letter groups, then affixes, then the lexicon, last a zero row."""

    languages: list[str]
    emission: np.ndarray
    transition: np.ndarray
    lexicon: np.ndarray

    def rows_of(self, words: Words) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.lexicon, words.hashes), len(self.lexicon) - 1)
        known = self.lexicon[at] == words.hashes
        return np.where(known, 2 * BUCKETS + at, len(self.emission) - 1)

    def scores(self, words: Words) -> np.ndarray:
        """A score for each word and language."""
        w = self.emission
        groups = np.stack([np.add.reduceat(w[words.groups, k], words.starts) for k in range(len(self.languages))], axis=1)
        return groups + w[words.affixes[:, 0]] + w[words.affixes[:, 1]] + w[self.rows_of(words)]


def chains(per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chain and place of each word: texts begin a new chain, and so does every ``CHAIN``-th word."""
    within = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = within % CHAIN
    return np.cumsum(place == 0) - 1, place


def forward_backward(scores: np.ndarray, transition: np.ndarray, chain: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the expected number of moves between languages."""
    n, k = (int(chain[-1]) + 1 if len(chain) else 0), scores.shape[1]
    length = np.bincount(chain, minlength=n)
    order = np.argsort(-length, kind="stable")
    seat = np.empty(n, np.int64)
    seat[order] = np.arange(n)
    steps = int(length.max()) if n else 0
    fit = np.zeros((steps, n, k), np.float32)
    fit[place, seat[chain]] = np.exp(scores - scores.max(1, keepdims=True))
    active = [int((length > t).sum()) for t in range(steps)]
    move = np.exp(transition).astype(np.float32)
    ahead = fit.copy()
    for t in range(steps):
        m = active[t]
        if t:
            ahead[t, :m] *= ahead[t - 1, :m] @ move
        ahead[t, :m] /= ahead[t, :m].sum(1, keepdims=True) + 1e-30
    back = np.ones((n, k), np.float32)
    moves = np.zeros((k, k))
    for t in range(steps - 1, 0, -1):
        m = active[t]
        after = fit[t, :m] * back[:m]
        before = ahead[t - 1, :m].copy()
        behind = after @ move.T
        total = (before * behind).sum(1, keepdims=True) + 1e-30
        moves += (before / total).T @ after * move
        ahead[t, :m] *= back[:m]
        back[:m] = behind / (behind.sum(1, keepdims=True) + 1e-30)
    if steps:
        ahead[0] *= back
    chances = ahead[place, seat[chain]]
    return chances / (chances.sum(1, keepdims=True) + 1e-30), moves


def train(texts: list[str], languages: list[str], rounds: int = 40, rate: float = 0.3, seed: int = 7) -> Model:
    """Fit a field to texts of known language.

    Texts are cut into pieces and dealt out in random order, so that chains switch languages and
    transitions can be learned.  Weights follow the gradient of the likelihood with per-weight rates.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    pieces = []
    for text, language in zip(texts, languages):
        words = text.split()
        for at in range(0, len(words), 60):
            pieces.append((" ".join(words[at:at + 60]), names.index(language)))
    random.shuffle(pieces)
    words = split_words([p for p, _ in pieces])
    if not len(words.hashes):
        return Model([], np.zeros((1, 0), np.float32), np.zeros((0, 0)), words.hashes)
    truth = np.repeat(np.array([y for _, y in pieces], np.int64), words.per_text)
    frequent, counts = np.unique(words.hashes, return_counts=True)
    lexicon = np.sort(frequent[np.argsort(-counts, kind="stable")[:LEXICON]])
    model = Model(names, np.zeros((2 * BUCKETS + len(lexicon) + 1, len(names)), np.float32), np.zeros((len(names),) * 2), lexicon)
    chain, place = chains(np.array([len(truth)]))
    known = np.eye(len(names))[truth]
    linked = place[1:] > 0
    seen = np.zeros_like(model.transition)
    np.add.at(seen, (truth[:-1][linked], truth[1:][linked]), 1)
    word_of_group = np.repeat(np.arange(len(truth)), np.diff(np.r_[words.starts, len(words.groups)]))
    rows = np.concatenate([words.groups, words.affixes[:, 0], words.affixes[:, 1], model.rows_of(words)])
    of = np.concatenate([word_of_group, *[np.arange(len(truth))] * 3])
    past, past_moves = np.full(model.emission.shape, 1e-6), np.full(model.transition.shape, 1e-6)
    for _ in range(rounds):
        chances, moves = forward_backward(model.scores(words), model.transition, chain, place)
        off = (known - chances) / len(truth)
        slope = np.stack([np.bincount(rows, off[of, k], minlength=len(model.emission)) for k in range(len(names))], axis=1)
        slope -= 1e-7 * model.emission
        past += slope ** 2
        model.emission += rate * slope / np.sqrt(past)
        model.emission[-1] = 0
        slope = (seen - moves) / len(truth) - 1e-6 * model.transition
        past_moves += slope ** 2
        model.transition += rate * slope / np.sqrt(past_moves)
    return model


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most_texts: int = 1000, most_chars: int = 10_000) -> Model:
    """A field learned from at most ``most_texts`` texts; of longer ones, from a piece of ``most_chars`` characters.

    Languages share the texts evenly, as far as they have them; those of least hash are taken of each.

    The piece lies anywhere in the text, as the text's hash says.  Rows without a language or text are left out.
    Without words in any other row the field knows no language.
    """
    usable = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    hashed = usable.select(F.xxhash64(text_col).alias("place"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    # Only hashes are compared over the whole table; texts leave their tasks once they are chosen.
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = (hashed.select("place", "lang").distinct().withColumn("turn", turn).filter(F.col("turn") <= most_texts)
              .orderBy("turn", "place").limit(most_texts).drop("turn"))
    begin = F.pmod("place", F.greatest(F.length("text") - most_chars, F.lit(0)) + 1) + 1
    piece = F.substring("text", begin.cast("int"), F.lit(most_chars))
    rows = hashed.join(F.broadcast(chosen), ["place", "lang"]).withColumn("text", piece)
    rows = rows.groupBy("place").agg(F.min(F.struct("text", "lang")).alias("row"))
    rows = [r["row"] for r in rows.orderBy("place").collect()]
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(texts: list[str], model: Model) -> tuple[list[str], np.ndarray]:
    """Language and mean word probability of each text; ``und`` and 0 without letters or known languages."""
    words = split_words(texts)
    if not len(words.hashes) or not model.languages:
        return ["und"] * len(texts), np.zeros(len(texts))
    chances, _ = forward_backward(model.scores(words), model.transition, *chains(words.per_text))
    has = words.per_text > 0
    mean = np.zeros((len(texts), len(model.languages)))
    mean[has] = np.add.reduceat(chances.astype(float), (np.cumsum(words.per_text) - words.per_text)[has])
    mean /= np.maximum(words.per_text, 1)[:, None]
    return [model.languages[k] if ok else "und" for k, ok in zip(mean.argmax(1), has)], np.minimum(mean.max(1), 1.0)


def predict(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score",
            keep_text: bool = False) -> DataFrame:
    """``docs`` with the language of each whole text and its score from 0 to 1, the text itself only if asked for.

    Null texts and texts without letters get ``und`` and 0.  Repeated rows get equal results.  The two
    new columns must not be among those of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    narrow = docs.select(*[c for c in docs.columns if c != text_col], text_col)
    kept = narrow if keep_text else narrow.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            found = [identify(texts[part], shared.value) for part in by_size(texts, 1_000_000)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept_names)], pa.array([x for names, _ in found for x in names], pa.string()),
                 pa.array(np.concatenate([np.zeros(0), *[s for _, s in found]]))], names=[*kept_names, lang_col, score_col])

    kept_names = kept.columns
    return narrow.mapInArrow(run, kept.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema)


def keep_recognised(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose language can't be told: no letters, or a score under ``least``.

    A model that knows no language tells nothing about texts with letters, so they all stay.
    """
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    lang, score = free_name(docs, "lang_pred"), free_name(docs, "score")
    known = predict(docs, model, text_col, lang, score, keep_text=True)
    return known.filter((F.col(lang) != "und") & (F.col(score) >= least)).select(*docs.columns)
