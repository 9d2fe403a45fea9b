"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are alike, for the kernel, in every run of four letters that they
share in order, also with other letters in between, which only dampen it. So an
insult is still recognised with inserted characters or a changed ending.

A sentence is as toxic as its worst word. A clean label therefore holds for
every word of the text; a toxic label goes to the words whose letter groups set
toxic texts apart from clean ones. On these words a linear support vector
machine is trained in the Nyström space of a few hundred landmark words. As the
model is then a weighted sum of kernels with fixed words, it is stored as one
weight per four letters, and scoring a word only adds up weights.

Letters beyond the Latin ones share their codes, dealt out so that neighbours in
an alphabet differ. Words under four letters carry no weight, so short words, as
most are in Chinese, are not told apart.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import CACHE_BYTES, stored_bytes
from churnlens.session import checkpoint_dir

ORDER, SPAN, DECAY = 4, 6, 0.7
LANDMARKS = 512
# Labelled documents that the model is fitted on, at most.
TRAIN_DOCUMENTS = 20_000
# Words of either class that the machine is trained on, at most; half of the clean ones are the hardest.
TRAIN_WORDS = 4_000
GRAM = 5
# Likelihood ratio from which a letter group counts as evidence; chance reaches it about once in 200,000 groups.
EVIDENCE = 20.0
_LETTERS, _LAST = 32, 0x250  # codes: 0 between words, 1 a letter without weight, then Latin letters by frequency
_PIECE, _STEP = 32, 24  # longer words are read in overlapping pieces
_SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){3,}\w(?!\S)")
_OFFSETS = [(0, *c) for c in combinations(range(1, SPAN), ORDER - 1)]


def words_of(text: str) -> set[str]:
    """Distinct lower-case words; letters written apart ("a b c d") also count as one word."""
    low = text.lower()
    found = set(low.split())
    found.update(re.sub(r"\W", "", m) for m in _SPACED.findall(low))
    return found


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _codes(words: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all words in a row, with gaps no subsequence can cross, and each letter's word."""
    pieces, owner = [], []
    for i, word in enumerate(words):
        word = letters(word)
        for at in range(0, max(len(word) - (_PIECE - _STEP), 1), _STEP):
            pieces.append(word[at : at + _PIECE])
            owner.append(i)
    points = np.frombuffer((" " * SPAN).join([*pieces, ""]).encode("utf-32-le", "replace"), np.uint32)
    codes = table[np.minimum(points, _LAST)]
    beyond = points >= _LAST
    codes[beyond] = points[beyond] % (_LETTERS - 2) + 2
    lengths = np.array([len(p) + SPAN for p in pieces], np.int64)
    return codes, np.repeat(np.arange(len(pieces)), lengths), np.array(owner, np.int64)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(start, four-letter index, weight) of all subsequences whose letters carry weight."""
    padded = np.concatenate([codes, np.zeros(SPAN, codes.dtype)]).astype(np.int64)
    for offsets in _OFFSETS:
        index, real = np.zeros(len(codes), np.int64), np.ones(len(codes), bool)
        for o in offsets:
            letter = padded[o : o + len(codes)]
            index = index * _LETTERS + letter
            real &= letter > 1
        at = np.flatnonzero(real)
        yield at, index[at], DECAY ** (offsets[-1] - ORDER + 1)


def _features(words: list[str], table: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Subsequence counts of each word over the known four-letter indices."""
    out = np.zeros((len(words), len(known)), np.float32)
    codes, piece, owner = _codes(words, table)
    for at, index, weight in _subsequences(codes):
        column = np.searchsorted(known, index)
        hit = (column < len(known)) & (known[np.minimum(column, len(known) - 1)] == index)
        np.add.at(out, (owner[piece[at[hit]]], column[hit]), weight)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Codes of letters, one weight per four letters, the bias, and the slope and shift of the probability."""

    table: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 2.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """Distance of each word from the separating plane; toxic above 0."""
        if not words:
            return np.zeros(0)
        codes, piece, owner = _codes(words, self.table)
        total = np.zeros(len(owner))
        for at, index, weight in _subsequences(codes):
            total += np.bincount(piece[at], self.weights[index] * weight, minlength=len(owner))
        worst = np.full(len(words), -np.inf)
        np.maximum.at(worst, owner, total)
        return worst + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 30) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, both classes weighing the same; Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    ridge, w = np.eye(x.shape[1]) * penalty, np.zeros(x.shape[1])
    ridge[-1, -1] = 1e-9
    loss = lambda v: share @ np.maximum(1 - y * (x @ v), 0) ** 2 + v @ ridge @ v
    for _ in range(steps):
        inside = y * (x @ w) < 1
        active, s = x[inside], share[inside, None]
        toward = np.linalg.solve(active.T @ (active * s) + ridge, active.T @ (s[:, 0] * y[inside])) - w
        step = next((t for t in 0.5 ** np.arange(12) if loss(w + t * toward) < loss(w) * (1 - 1e-9)), None)
        if step is None:
            break
        w = w + step * toward
    return w[:-1], float(w[-1])


def _fit_words(toxic: list[str], clean: list[str]) -> ToxicityModel:
    marks = toxic[: LANDMARKS // 2] + clean[: LANDMARKS // 2]
    common = [c for c, _ in Counter("".join(map(letters, marks))).most_common() if ord(c) < _LAST][: _LETTERS - 2]
    table = np.ones(_LAST + 1, np.uint8)
    table[ord(" ")] = 0
    for code, letter in enumerate(common, 2):
        table[ord(letter)] = code
    codes, _, _ = _codes(marks, table)
    known = np.unique(np.concatenate([index for _, index, _ in _subsequences(codes)]))
    if not len(known):
        return ToxicityModel(table, np.zeros(_LETTERS**ORDER, np.float32), -1.0)
    landmark = _features(marks, table, known)
    values, vectors = np.linalg.eigh((landmark @ landmark.T).astype(float))
    sound = values > 1e-6 * values.max()
    whiten = vectors[:, sound] / np.sqrt(values[sound])  # the Nyström map: kernels with the landmarks, made orthonormal
    words = toxic + clean
    x = np.vstack([_features(words[i : i + 500], table, known) @ landmark.T @ whiten for i in range(0, len(words), 500)])
    w, bias = _separate(x, np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0))
    weights = np.zeros(_LETTERS**ORDER, np.float32)
    weights[known] = landmark.T @ (whiten @ w)
    return ToxicityModel(table, weights, bias)


def grams(word: str) -> set[str]:
    """Groups of five letters, where the ends of the word count as letters."""
    marked = f"^{word}$"
    return {marked[i : i + GRAM] for i in range(len(marked) - GRAM + 1)}


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three independent minima over the hashes of a text's word triples, which near copies mostly share."""
    for batch in batches:
        keys = []
        for text in batch.column("text").to_pylist():
            words = (text or "").encode("utf-8", "replace").split()
            triples = [zlib.crc32(b" ".join(t)) for t in zip(words, words[1:], words[2:])] or [zlib.crc32(b" ".join(words))]
            hashes = np.array(triples, np.uint32)
            keys.append([int((hashes * np.uint32(odd)).min()) for odd in (1, 2654435761, 2246822519)])
        columns = [pa.array([k[i] for k in keys], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(batch.columns + columns, names=[*batch.schema.names, "k0", "k1", "k2"])


def _one_per_family(rows: DataFrame) -> DataFrame:
    """(text, toxic) of one text of every group of copies and near copies.

    Otherwise every word of a toxic text that is copied often would look like an insult.
    """
    rows = rows.mapInArrow(_families, "text string, toxic int, pick long, k0 long, k1 long, k2 long")
    for key in ("k0", "k1", "k2"):
        rows = rows.groupBy(key).agg(F.min(F.struct("pick", "toxic", *[k for k in ("k0", "k1", "k2") if k > key], "text")).alias("kept")).select("kept.*")
    return rows.select("text", "toxic")


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents with each word and each letter group."""
    for batch in batches:
        counts = {(kind, label): Counter() for kind in (0, 1) for label in (0, 1)}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {w for w in map(letters, words_of(text or "")) if len(w) >= ORDER}
            counts[0, toxic].update(words)
            counts[1, toxic].update(set().union(*map(grams, words)))
        for kind in (0, 1):
            clean, toxic = counts[kind, 0], counts[kind, 1]
            terms = list(clean | toxic)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array([kind == 1] * len(terms), pa.bool_()),
                 pa.array([toxic[t] for t in terms], pa.int64()), pa.array([clean[t] for t in terms], pa.int64())],
                names=["term", "is_gram", "toxic", "clean"])


def _with_any(words: DataFrame, telling: set[str]) -> DataFrame:
    """The words that hold a telling letter group; there are at most TRAIN_WORDS groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not telling.isdisjoint(grams(w)) for w in batch.column(0).to_pylist()], pa.bool_()))

    return words.select("word", "toxic").mapInArrow(run, "word string, toxic long")


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", documents: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """Fit on ``labelled``, of which at most ``documents`` rows, picked by a hash of their text, are read.

    Rows without a label (0 or 1) are left out. Without any toxic or any clean
    row the model calls everything clean.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(labelled[text_col].alias("text"), labelled[label_col].cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows = rows.withColumn("pick", F.xxhash64("text"))
    total = rows.count()
    if total > documents:
        rows = rows.where(F.col("pick") / F.lit(2.0**64) + 0.5 < 0.95 * documents / total)
    rows = _one_per_family(rows).checkpoint()
    n_toxic, n_clean = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    nothing = ToxicityModel(np.ones(_LAST + 1, np.uint8), np.zeros(_LETTERS**ORDER, np.float32), -1.0)
    if not n_toxic or not n_clean:
        return nothing
    terms = rows.mapInArrow(_terms, "term string, is_gram boolean, toxic long, clean long").groupBy("term", "is_gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic + clean > 1").checkpoint()
    words = terms.where("not is_gram").withColumnRenamed("term", "word")
    found = terms.where("is_gram").select(F.col("term").alias("gram"), F.col("toxic").alias("t"), F.col("clean").alias("c"))
    both, share = F.col("t") + F.col("c"), n_toxic / (n_toxic + n_clean)
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (both * expected))).otherwise(0.0)
    ratio = 2 * (part("t", share) + part("c", 1 - share))
    telling = {r["gram"] for r in found.where(F.col("t") * n_clean > 9 * F.col("c") * n_toxic).withColumn("ratio", ratio)
               .where(F.col("ratio") > EVIDENCE).orderBy(F.desc("ratio"), "gram").limit(TRAIN_WORDS).collect()}
    if not telling:
        return nothing
    toxic = [r["word"] for r in _with_any(words.where("toxic > clean"), telling).orderBy(F.desc("toxic"), "word").limit(TRAIN_WORDS).collect()]
    if not toxic:
        return nothing
    clean_words = words.where(F.col("clean") > F.col("toxic"))
    clean = [r["word"] for r in clean_words.orderBy(F.desc("clean"), "word").limit(TRAIN_WORDS // 2).collect()]
    model = _fit_words(toxic, clean)
    for _ in range(4):  # the clean words that the machine finds most toxic teach it most
        hardest = _score_words(clean_words.select("word"), model).orderBy(F.desc("margin"), "word").limit(TRAIN_WORDS // 4)
        clean += sorted({r["word"] for r in hardest.collect()} - set(clean))
        model = _fit_words(toxic, clean)
    return model


def _score_words(words: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(model)  # a fixed 4 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.margins(batch.column(0).to_pylist()), pa.float64())], names=["word", "margin"])

    return words.mapInArrow(run, "word string, margin double")


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that the words of few texts are held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _judge(model: ToxicityModel):
    """A function from texts to their scores and worst words; it remembers words."""
    known: dict[str, float] = {}
    held = 0

    def judge(texts: list[str | None]) -> tuple[np.ndarray, list[str | None]]:
        nonlocal held
        found = [words_of(text or "") for text in texts]
        if held > CACHE_BYTES:
            known.clear()
            held = 0
        new = list(set().union(*found).difference(known))
        held += stored_bytes(new)
        for at in range(0, len(new), 50_000):
            some = new[at : at + 50_000]
            known.update(zip(some, model.margins(some).tolist()))
        worst = [max(words, key=lambda w: (known[w], w)) if words else None for words in found]
        return model.probability(np.array([known[w] if w else -50.0 for w in worst])), worst

    return judge


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, score, worst_word).

    ``score`` is the probability from 0 to 1 that the text is toxic, taken from
    its worst word, wherever that stands. Null texts and texts without words
    have the lowest score and no worst word. Repeated rows come out repeated;
    ids are passed on as they are. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed 4 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(shared.value)
        for batch in _slices(batches):
            scores, worst = judge(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(worst, pa.string())], names=["id", "score", "worst_word"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, score double, worst_word string").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; all columns stay, whatever their names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed 4 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _judge(shared.value)
        for batch in _slices(batches):
            clean = judge(batch.column(0).to_pylist())[0] < limit
            yield pa.RecordBatch.from_arrays([batch.column(1).filter(pa.array(clean))], names=["document"])

    columns = F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)])
    rows = docs.select(docs[text_col].cast("string").alias("text"), columns.alias("document"))
    kept = rows.mapInArrow(run, rows.select("document").schema)
    return kept.select(*[F.col(f"document.c{i}").alias(c) for i, c in enumerate(docs.columns)])
