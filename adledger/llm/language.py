"""Language identification with a string kernel.

Two texts are alike by the character n-grams present in both, of one to four
characters (a blended spectrum), divided by the geometric mean of how many
each has. Landmark texts approximate the kernel (Nyström), and a ridge
regression for each language tells it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.llm.frames import text_of

UNKNOWN = "und"
LONGEST = 4
# N-grams are told apart by a hash of this many bits.
BITS = 16


def _present(text: str) -> np.ndarray:
    """Which n-grams ``text`` has, as sorted hash values."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    found = np.zeros(1 << BITS, bool)
    gram = np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        if len(points) <= n:
            break
        gram = (gram[: len(points) - n] + points[n:] + np.uint32(1)) * np.uint32(2654435761)
        gram ^= gram >> np.uint32(15)
        found[gram >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(found)


def _rows(found: list[np.ndarray]) -> np.ndarray:
    """Presence vectors from the n-grams :func:`_present` in texts, each divided by the root of its count."""
    out = np.zeros((len(found), 1 << BITS), np.float32)
    for i, grams in enumerate(found):
        out[i, grams] = 1 / np.sqrt(max(1, len(grams)))
    return out


def _kernel(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The kernel values of all pairs, from blocks of texts, as whole vectors take much room."""
    blocks = [slice(i, i + 128) for i in range(0, max(len(a), len(b)), 128)]
    columns = []
    for at in blocks:
        if b[at]:
            right = _rows(b[at]).T
            columns.append(np.vstack([_rows(a[rows]) @ right for rows in blocks if a[rows]]))
    return np.hstack(columns)


@dataclass(frozen=True)
class LanguageModel:
    """For each n-gram its weight in each language's regression.

    The regression is linear in the kernel values, and these are linear in
    the presence vector, so landmarks and weights fold into one matrix.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its share of all languages' scores."""
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        values = np.vstack([_rows([*map(_present, texts[i : i + 64])]) @ self.weights for i in range(0, len(texts), 64)])
        sharp = np.exp(6 * (values - values.max(axis=1, keepdims=True)))
        best = values.argmax(axis=1)
        return np.array(self.languages, object)[best], 1 / sharp.sum(axis=1)


def fit_languages(docs: DataFrame, per_language: int = 400, landmarks_per_language: int = 40, ridge: float = 1e-2,
                  id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang") -> LanguageModel:
    """Learn from at most ``per_language`` whole texts for each language.

    The texts are picked by a hash of their id. Rows without a language or
    without a letter teach nothing. If no row is left, every language is unknown.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("_id").cast("string")), "_id")
    rows = docs.select(F.col(id_column).alias("_id"), F.col(lang_column).cast("string").alias("lang"), text_of(text_column).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Ids are ranked without their texts; rows that repeat an id and its language come back together.
    picked = rows.select("_id", "lang").withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= per_language)
    ids = picked.groupBy("_id", "lang").agg(F.min("_place").alias("_place"))

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(grams=[_present(text).astype(np.int32) for text in batch["text"]]).drop(columns="text")

    some = rows.join(F.broadcast(ids), ["_id", "lang"]).select("lang", "_place", "text")
    learned = some.mapInPandas(present, "lang string, _place int, grams array<int>").toArrow().to_pandas().sort_values(["lang", "_place"])
    if learned.empty:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    languages = tuple(sorted(learned["lang"].unique()))
    x = list(learned["grams"])
    landmarks = list(learned.loc[learned["_place"] <= landmarks_per_language, "grams"])
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = _kernel(x, landmarks) @ whiten
    target = (learned["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(float)
    balance = 1 / target.sum(axis=0)[target.argmax(axis=1)]
    left = (features * balance[:, None]).T @ features + ridge * np.eye(features.shape[1]) / len(learned)
    solved = whiten @ np.linalg.solve(left, (features * balance[:, None]).T @ target)
    weights = sum(_rows(landmarks[i : i + 128]).T @ solved[i : i + 128] for i in range(0, len(landmarks), 128))
    return LanguageModel(languages, weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` for every whole text.

    A text that is null or has no letter is ``und`` with score 0. Copies get
    the same answer. Other columns are ignored.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            languages, scores = model.predict(list(batch["text"])) if len(batch) else ([], [])
            known = batch["letters"].to_numpy(bool)
            yield pd.DataFrame({id_column: batch["id"], "lang_pred": np.where(known, languages, UNKNOWN),
                                "score": np.where(known, scores, 0.0).astype(float)})

    text = text_of(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    return rows.mapInPandas(predict, f"`{id_column}` long, lang_pred string, score double")
