"""Language identification with multinomial naive Bayes over hashed character n-grams.

Letters of each word give two kinds of features: the pair and the triple of characters
around them, with word edges as a character of their own. A feature is hashed to one
of `FEATURES` numbers. A language's model is the log probability of every feature.
The matrix of these is broadcast, and each task scores whole batches of texts with it:
every distinct word is scored once, and a text adds up the scores of its words.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.llm.words import return_memory, slices, split_words
from brinelake.sources.inputs import read_input

FEATURES = 1 << 15
UNKNOWN = "und"
_PARTS = 16
_SLICE = 1 << 20


class LanguageModel(NamedTuple):
    """Log probabilities: a row for each feature, a column for each language."""

    languages: list[str]
    log_probabilities: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words, and for each the number of its word."""
    text = "\n" + "\n".join(words.to_pylist()).lower() + "\n"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.cumsum(points == 10) - 1
    letter = _letters()[points]
    points = np.where(letter, points, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    pair = points[at - 1] * np.uint64(0x9E3779B1) + points[at] * np.uint64(0x85EBCA77) + np.uint64(1)
    triple = pair * np.uint64(0xC2B2AE3D) + points[at + 1] * np.uint64(0x27D4EB2F)
    hashed = np.concatenate((pair, triple)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURES.bit_length() + 1)
    return hashed.astype(np.int64), np.concatenate((word[at], word[at]))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of the batches, one row for each language met."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text"), _SLICE):
            words = split_words(texts)
            feature, word = _features(words.distinct)
            languages = batch.column("lang").slice(done, len(texts)).dictionary_encode()
            done += len(texts)
            language = languages.indices.to_numpy(zero_copy_only=False)[words.rows()]
            for i, name in enumerate(languages.dictionary.to_pylist()):
                often = np.bincount(words.codes[language == i], minlength=len(words.distinct))
                seen = np.bincount(feature, often[word], FEATURES)
                counts[name] = counts.get(name, 0) + seen
    return_memory()
    yield pa.RecordBatch.from_pydict(
        {"lang": pa.array(counts, pa.string()), "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())}
    )


def fit(labelled: DataFrame, documents_per_language: int = 20_000) -> LanguageModel:
    """Learn from the columns `text` and `lang`; rows with a null in either are ignored.

    A language with more than `documents_per_language` documents gives about that many,
    drawn at random with a fixed seed. So the model's cost does not grow with the corpus.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    have = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not have:
        return LanguageModel([], np.zeros((FEATURES, 0)))
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(k, min(1.0, documents_per_language / n)) for k, n in have.items()], "lang string, share double")
    chosen = (
        rows.join(F.broadcast(shares), "lang")
        .where(F.rand(seed=0) < F.col("share"))
        .select("text", "lang")
        .repartition(_PARTS)
    )
    counts = {name: np.ones(FEATURES) for name in sorted(have)}
    for row in chosen.mapInArrow(_count_features, "lang string, counts binary").collect():
        counts[row["lang"]] += np.frombuffer(row["counts"])
    table = np.stack(list(counts.values()), axis=1)
    return LanguageModel(list(counts), np.log(table / table.sum(axis=0)))


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of the likeliest language and its probability (`lang`, `score`).

    A text that is null, or has no letter, gives ("und", 0.0), as does a model that
    learned nothing. Equal scores give the first language in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        names, table = shared.value
        words = split_words(texts)
        feature, word = _features(words.distinct)
        row, n = words.rows(), len(texts)
        has_letters = np.zeros(len(words.distinct))
        has_letters[word] = 1
        known = (np.bincount(row, has_letters[words.codes], n) > 0) & (len(names) > 0)
        scores = np.zeros((max(1, len(names)), n))
        for i in range(len(names)):
            of_word = np.bincount(word, table[feature, i], len(words.distinct))
            scores[i] = np.bincount(row, of_word[words.codes], n)
        best = scores.argmax(axis=0)
        sure = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        told = pa.array([*names, UNKNOWN]).take(pa.array(np.where(known, best, len(names))))
        return pa.StructArray.from_arrays([told, pa.array(np.where(known, sure, 0.0))], ["lang", "score"])

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = pa.concat_arrays([scored(part) for part in slices(texts, _SLICE)] or [scored(texts)])
        return_memory()
        return found

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document by a model of those that are not held out.

    Returns doc_id, held_out, lang_pred and score. Only the text decides a prediction.
    """
    documents = read_input(spark, folder, "documents")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model, spark).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
