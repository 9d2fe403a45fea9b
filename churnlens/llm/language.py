"""Language identification: words first, then ever shorter letter groups.

A word seen in training counts with its log frequency in each language. An
unseen word counts with its letter groups: those of five letters, if any is
known, else of four, and so on down to single letters. The ends of a word count
as letters, so endings and beginnings tell languages apart.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.words import CACHE_BYTES, stored_bytes
from churnlens.session import checkpoint_dir

LONGEST = 5
# Labelled documents of each language that the model is fitted on, at most about.
TRAIN_DOCUMENTS = 5_000
# Words, and letter groups of each length, that the model keeps of each language, at most: those seen most.
KEPT = 15_000
UNKNOWN = "und"


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def groups(word: str, length: int) -> list[str]:
    """Letter groups of a word whose ends are marked; single letters without the marks."""
    marked = f"^{word}$" if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """``terms[0]`` has known words, ``terms[n]`` letter groups of length n; each names a row of ``logs``.

    ``logs`` has a term's log frequency in each language relative to their mean,
    so that it only weighs languages against each other. Row 0 is all zeros.
    """

    languages: tuple[str, ...]
    terms: tuple[dict[str, int], ...]
    logs: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        """One row per word: its own log frequencies, or the mean of its longest known letter groups."""
        rows, sizes = [], []
        for word in words:
            own = self.terms[0].get(word)
            found = [own] if own is not None else []
            for length in range(LONGEST, 0, -1):
                if found:
                    break
                known = self.terms[length]
                found = [known[g] for g in groups(word, length) if g in known]
            rows += found or [0]
            sizes.append(len(found) or 1)
        if not words:
            return np.zeros((0, len(self.languages)))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        return np.add.reduceat(self.logs[rows], starts, axis=0) / np.array(sizes)[:, None]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[lang].update((text or "").lower().split())
        for lang, found in counts.items():
            clean: Counter = Counter()
            for word, n in found.items():
                clean[letters(word)] += n
            del clean[""]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(clean), pa.string()), pa.array(list(clean), pa.string()), pa.array(list(clean.values()), pa.int64())],
                                             names=["lang", "word", "n"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            counts[lang, 0, word] += n
            for length in range(1, LONGEST + 1):
                for group in groups(word, length):
                    counts[lang, length, group] += n
        langs, kinds, terms = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(kinds, pa.int32()), pa.array(terms, pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         names=["lang", "kind", "term", "n"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", documents: int = TRAIN_DOCUMENTS) -> LanguageModel:
    """Fit on ``labelled``, of which at most about ``documents`` rows of each language, picked by a hash of their text, are read.

    So a rare language is learned from all its rows and keeps as many words as a
    common one. Rows without a text or a language are left out.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].cast("string").alias("lang")).where("text is not null and lang is not null")
    common = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().where(F.col("count") > documents).collect()}
    if common:
        share = F.create_map(*[F.lit(v) for lang, n in common.items() for v in (lang, 0.95 * documents / n)])[F.col("lang")]
        rows = rows.where(share.isNull() | (F.xxhash64("text") / F.lit(2.0**64) + 0.5 < share))
    words = rows.mapInArrow(_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    terms = words.mapInArrow(_groups, "lang string, kind int, term string, n long").groupBy("lang", "kind", "term").agg(F.sum("n").alias("n")).checkpoint()
    totals = {(r["lang"], r["kind"]): r["n"] for r in terms.groupBy("lang", "kind").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted({lang for lang, _ in totals}))
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    place = F.row_number().over(Window.partitionBy("kind", "lang").orderBy(F.desc("n"), "term"))
    per_term = terms.withColumn("place", place).groupBy("kind", "term").agg(F.sum("n").alias("n"), F.min("place").alias("place"), *by_language)
    per_term = per_term.where((F.col("n") > 1) & (F.col("place") <= KEPT)).drop("n", "place").checkpoint()
    known: list[dict[str, int]] = []
    logs = [np.zeros((1, len(languages)))]
    for kind in range(LONGEST + 1):
        kept = per_term.where(F.col("kind") == kind).drop("kind").orderBy("term").toPandas()
        first = sum(map(len, logs))
        known.append({term: first + i for i, term in enumerate(kept["term"])})
        if len(kept):
            sizes = np.array([max(totals.get((lang, kind), 0), 1) for lang in languages])
            # What is added for unseen terms is alike in all languages, so that one with few texts doesn't seem to know everything.
            rates = np.log(kept.drop(columns="term").to_numpy(float) / sizes + 0.5 / sizes.max())
            logs.append(rates - rates.mean(axis=1, keepdims=True))
    return LanguageModel(languages, tuple(known), np.vstack(logs).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, lang_pred, score).

    ``score`` is the share of the best language in the evidence, from 0 to 1.
    Null texts and texts without a letter are ``und`` with score 0, as is every
    text if the model knows no language. Repeated rows come out repeated; ids
    are passed on as they are. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most KEPT words, and KEPT groups of each length, a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        size, held, languages = 0, 0, shared.value.languages
        evidence = np.zeros((1 << 16, len(languages) + 1), np.float32)  # the last column is 1 for words with letters
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):  # holds the words of few texts at once
            found, scores = [], []
            counted = [Counter((text or "").lower().split()) for text in batch.column(1).to_pylist()]
            if held > CACHE_BYTES:
                known, size, held = {}, 0, 0
            new = [w for w in set().union(*counted) if w not in known]
            held += stored_bytes(new)
            while size + len(new) > len(evidence):
                evidence = np.vstack([evidence, np.zeros_like(evidence)])
            clean = [letters(w) for w in new]
            evidence[size : size + len(new), :-1] = shared.value.evidence(clean)
            evidence[size : size + len(new), -1] = [bool(w) for w in clean]
            known.update(zip(new, range(size, size + len(new))))
            size += len(new)
            for counts in counted:
                times = np.fromiter(counts.values(), np.float32, len(counts))
                total = times @ evidence[np.fromiter(map(known.__getitem__, counts), np.int64, len(counts))]
                if not languages or not total[-1]:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                weighed = np.exp(total[:-1] - total[:-1].max())
                found.append(languages[int(weighed.argmax())])
                scores.append(float(weighed.max() / weighed.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)
