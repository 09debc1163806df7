"""Text quality by compression with dictionaries of good and bad text.

A text that shares its phrases with good text compresses better with a
dictionary built from good text. The difference of the two compressed sizes,
per byte of text, becomes a probability on a curve fitted to labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adledger.llm.frames import BATCH_ROWS, settled, text_of

LEVEL = 3
DICTIONARY_BYTES = 112_640
# Dictionaries trained on the starts of texts tell the classes apart better than those trained on whole texts.
SAMPLE_BYTES = 1_500


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, and the curve from size differences to scores."""

    good: bytes
    bad: bytes
    differences_at: np.ndarray
    scores_at: np.ndarray

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """How many bytes per byte of text the good dictionary saves over the bad one."""
        sizes = []
        for content in (self.bad, self.good):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=words).compress
            sizes.append(np.array([len(compress(text)) for text in texts], dtype=float))
        return (sizes[0] - sizes[1]) / np.maximum(1, [len(text) for text in texts])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.good or not self.bad:
            return np.full(len(texts), 0.5)
        return np.interp(self.differences(texts), self.differences_at, self.scores_at)


def _rising_curve(x: np.ndarray, y: np.ndarray, good_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Points of the best rising curve of ``y`` over ``x``, with the classes weighing what they do in all labels."""
    order = np.argsort(x, kind="stable")
    share = np.where(y == 1, good_share / max(1, (y == 1).sum()), (1 - good_share) / max(1, (y == 0).sum()))
    blocks: list[list[float]] = []  # weight, weighted label, weighted x
    for at, label, weight in zip(x[order], y[order], share[order], strict=True):
        blocks.append([weight, weight * label, weight * at])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    weight, label, at = np.array(blocks).T
    # The ends keep rising a little, so that no two differences share a score.
    far = 10 * (np.abs(x).max() + 1e-3)
    return np.concatenate([[-far], at / weight, [far]]), np.concatenate([[0], 0.01 + 0.98 * label / weight, [1]])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 6_000, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class, picked by a hash of their id.

    The starts of half of them build the dictionaries, the whole texts of the other half set the curve. Labels
    other than 0 and 1 and labels without a document are ignored. Without
    documents of both classes there is nothing to learn: every text then scores 0.5.
    """
    label = F.col(label_column).cast("int").alias("label")
    pick = F.xxhash64(F.col(id_column).cast("string"))
    rows = labels.select(F.col(id_column).alias("_id"), label, pick.alias("_pick"))
    share = rows.filter("label in (0, 1)").agg(F.avg("label")).first()[0] or 0.5
    sample = None
    for value in (0, 1):
        some = rows.filter(F.col("label") == value).orderBy("_pick", "_id").limit(per_class)
        sample = some if sample is None else sample.union(some)
    texts = docs.select(F.col(id_column).alias("_id"), text_of(text_column).alias("text"))
    # At most twice per_class rows, so their ids fit a broadcast.
    first = F.row_number().over(Window.partitionBy("label").orderBy("_pick", "_id")) % 2 == 1
    labelled = settled(texts.join(F.broadcast(sample.withColumn("first", first)), "_id"), "quality_texts")
    starts = labelled.filter("first").select("label", F.substring(F.encode("text", "utf-8"), 1, SAMPLE_BYTES).alias("start"), "_pick", "_id")
    found = starts.orderBy("_pick", "_id").toArrow().to_pandas()
    contents = [_dictionary(list(found.loc[found["label"] == value, "start"])) for value in (1, 0)]
    model = QualityModel(*contents, np.array([-1.0, 1.0]), np.array([0.5, 0.5]))
    if not all(contents):
        return model

    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "difference": model.differences([text.encode("utf-8") for text in batch["text"]])})

    rest = labelled.filter("not first")
    if rest.select("label").distinct().count() < 2:
        rest = labelled
    measured = rest.select("text", "label").mapInPandas(differ, "label int, difference double").toArrow()
    return QualityModel(*contents, *_rising_curve(measured["difference"].to_numpy(), measured["label"].to_numpy(), share))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; from texts too few to train on, their plain content, and nothing from none."""
    if not texts:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:].ljust(8, b" ")


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and a ``score`` from 0 to 1 for every whole text.

    Null texts count as empty; an empty text gets the score of no difference.
    Copies get the same score. Other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.encode("utf-8") for text in batch["text"]]
            yield pd.DataFrame({id_column: batch["id"], "score": model.scores(texts)})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    return rows.mapInPandas(score, f"`{id_column}` long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_column: str = "text") -> DataFrame:
    """The documents with a score of at least ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BATCH_ROWS) for at in range(0, len(batch), BATCH_ROWS)):
                texts = [(text or "").encode("utf-8") for text in part.column(text_column).to_pylist()]
                yield part.filter(pa.array(model.scores(texts) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
