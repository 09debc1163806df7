"""Mistyped media types and the spelling that was probably meant."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.expressions import device_type, report_label


def plain_form(text: str) -> str:
    """``text`` in one width and case, without white space."""
    return "".join(unicodedata.normalize("NFKC", text).split()).lower()


def alike_spellings(spellings: DataFrame) -> DataFrame:
    """All pairs of ``spelling`` and ``other`` whose plain forms are at most one edit apart.

    Such forms are equal or share a form with one character left out, so pairs
    meet on those and no others are compared.
    """
    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["spelling"]:
                plain = plain_form(text)
                rows += [(text, plain, part) for part in {plain, *(plain[:i] + plain[i + 1 :] for i in range(len(plain)))}]
            yield pd.DataFrame(rows, columns=["spelling", "plain", "part"])

    parts = spellings.select("spelling").mapInPandas(forms, "spelling string, plain string, part string")
    others = parts.select(F.col("spelling").alias("other"), F.col("plain").alias("other_plain"), "part")
    near = F.levenshtein("plain", "other_plain") <= 1
    return parts.join(others, "part").where((F.col("spelling") != F.col("other")) & near).select("spelling", "other").distinct()


def media_spelling_fixes(labels: DataFrame, times: int = 20) -> DataFrame:
    """Spellings with an alike one that is at least ``times`` as frequent, which is suggested.

    ``labels`` has every ``media_type`` with its ``rows``. Of several the most
    frequent is suggested, ties to the first in code-point order.
    """
    counts = labels.select(F.col("media_type").alias("spelling"), "rows")
    pairs = alike_spellings(counts).join(counts, "spelling").join(
        counts.select(F.col("spelling").alias("other"), F.col("rows").alias("other_rows")), "other")
    best = Window.partitionBy("spelling").orderBy(F.desc("other_rows"), "other")
    chosen = pairs.where(F.col("other_rows") >= times * F.col("rows")).withColumn("place", F.row_number().over(best)).where("place = 1")
    changes = (device_type("spelling") != device_type("other")) | (report_label("spelling") != report_label("other"))
    return chosen.select(F.col("spelling").alias("media_type"), "rows", F.col("other").alias("suggestion"), changes.alias("label_changes"))
