"""The stages from raw documents to packed sequences, one after the other."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, letters: str = "abcdefghij", words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def _write(spark, folder, texts, labels):
    rows = [(i, text, "en", f"src{i % 7}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_works_on_what_the_one_before_kept(spark, scratch):
    good = [_text(i) for i in range(60)]
    junk = [f"BUY {i} NOW!!! $$$ " * 40 for i in range(30)]  # made up to be told from the rest
    changed = good[1].split()
    changed[40] = "edited"
    texts = [*good, *junk, good[0], good[0].replace(" ", "  "), " ".join(changed)]
    _write(spark, scratch, texts, [(i, int(i < 60), 0) for i in range(90)])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({row["doc_id"] for row in docs.select("doc_id").collect()})
    quality, exact, near = kept
    assert quality == {*range(60), 90, 91, 92}
    assert len(exact) == 61 and len(exact & {0, 90, 91}) == 1
    assert near == exact - {92}
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {row["doc_id"] for row in pieces} <= near
    ends: dict[int, int] = {}
    for row in sorted(pieces, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 4096


def test_no_documents_give_no_sequences(spark, scratch):
    _write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
