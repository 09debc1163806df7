"""Packing tokenized documents into sequences of a fixed length.

Best-fit with bounded space: a packer keeps a fixed number of open bins and
a bitset of the free lengths among them. A piece goes to the bin it fills
best. When none has room and all are open, the fullest closes first.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.llm.frames import settled, text_of
from adledger.llm.hashing import batches_of

SEQUENCE_LENGTH = 4096
END_ID = 1

# Pre-tokenization of word_bpe_49k.json after lower-casing, stated in its own file.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Below this code point, lower-casing works on single characters and NFC changes nothing.
_PLAIN = re.compile("[\x00-ɏ]*")


def _plain_words() -> re.Pattern[str]:
    """``_WORDS`` for lower-cased plain text: with its few characters listed, text is cut about twice as fast."""
    import regex

    characters = sorted({c for i in range(0x250) for c in chr(i).lower()})
    words = _WORDS
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        words = words.replace(kind, "".join(c for c in characters if regex.fullmatch(kind, c)))
    return re.compile(words)


class _Pieces(dict[str, bytes]):
    """Token ids of pieces of plain text, worked out when first asked for.

    Once ``memory`` pieces are held, they are set aside and a new set begins.
    It takes over those that are asked for again, so frequent pieces stay.
    """

    def __init__(self, model, memory: int):
        super().__init__()
        self.model, self.memory = model, memory
        self.aside: dict[str, bytes] = {}
        # How byte-level BPE writes bytes as characters: printable ones as
        # themselves, the others from code point 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.memory:
            self.aside = dict(self)
            self.clear()
        ids = self.aside.get(piece)
        if ids is None:
            tokens = self.model.tokenize(piece.encode("utf-8").decode("latin-1").translate(self.letters))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        self[piece] = ids
        return ids


class _Encoder:
    """Token ids of whole texts as little-endian bytes, remembering the pieces seen.

    Tokens never cross the pieces that pre-tokenization makes, so a text's ids
    are those of its pieces in turn. Plain texts are cut into pieces as a whole,
    others word by word. ``memory`` bounds how many of each are remembered.
    """

    def __init__(self, path: str, memory: int = 300_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.split = _plain_words().findall
        self.memory = memory
        self.words: dict[str, bytes] = {}
        self.pieces = _Pieces(self.tokenizer.model, memory)

    def _text(self, text: str) -> bytes | None:
        """The ids of a plain text; nothing for any other."""
        if _PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.pieces.__getitem__, self.split(text.lower())))
        return None

    def _word(self, word: str) -> bytes:
        plain = self._text(word)
        if plain is not None:
            return plain
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        plain = self._text(text)
        if plain is not None:
            return plain
        words = text.replace("\n", " ").split(" ")
        if len(self.words) >= self.memory:
            self.words.clear()
        known = self.words
        for word in {*words}.difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))


_ENCODERS: dict[str, _Encoder] = {}


def encoder(path: str) -> _Encoder:
    """The encoder for a tokenizer file, one for each worker process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = _Encoder(path)
    return _ENCODERS[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 length: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: its token ids, an end id, cut every ``length`` ids.

    Returns the id column, ``piece``, ``start``, ``length`` and ``ids_crc32``, and with
    ``keep_ids`` the ids as ``ids``. A null text counts as empty: its only id is the end id.
    """
    fields = [T.StructField(id_column, T.LongType()), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    end = struct.pack("<I", END_ID)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            ids_of, texts = batch["id"].to_numpy(), list(batch["text"])
            # Some hundred texts at a time, as ids take more room than text.
            for first, last in batches_of(texts):
                rows = []
                for doc_id, text in zip(ids_of[first:last], texts[first:last], strict=True):
                    ids = encode(text) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[at : at + 4 * length]
                        row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                        rows.append((*row, np.frombuffer(part, "<i4")) if keep_ids else row)
                yield pd.DataFrame(rows, columns=[f.name for f in fields])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text_column).alias("text"))
    return texts.mapInPandas(cut, T.StructType(fields))


class BestFit:
    """Open bins of one packer, found by free length through a bitset."""

    def __init__(self, size: int, open_bins: int):
        self.size, self.most, self.count = size, open_bins, 0
        self.free = 0  # bit f is set while an open bin has f free places
        self.bins: dict[int, list[int]] = {}
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the place in it for a piece of at most ``size``."""
        room = self.free >> length
        if room:
            free = length + (room & -room).bit_length() - 1
            number = self._take(free)
        else:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            number, free = self.made, self.size
            self.made += 1
        if free > length:
            self._open(free - length, number)
        return number, self.size - free

    def _take(self, free: int) -> int:
        bins = self.bins[free]
        number = bins.pop()
        self.count -= 1
        if not bins:
            self.free ^= 1 << free
        return number

    def _open(self, free: int, number: int) -> None:
        self.bins.setdefault(free, []).append(number)
        self.free |= 1 << free
        self.count += 1

    def still_open(self) -> dict[int, int]:
        """Used length of each open bin."""
        return {number: self.size - free for free, bins in self.bins.items() for number in bins}


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, open_bins: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Each task packs the pieces it reads. Bins that end up open are pieces
    themselves for a second packer, one for every few dozen tasks, so that
    hardly any sequence stays part-filled. ``pieces`` must be a settled
    table with a ``length`` from 1 to ``length``: its rows then come in the
    same order whenever a task runs again. Sequences have no gaps.
    """
    placed_type = T.StructType([*pieces.schema.fields, T.StructField("_bin", T.LongType()),
                                T.StructField("_at", T.LongType()), T.StructField("_open", T.LongType())])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer, base = BestFit(length, open_bins), TaskContext.get().partitionId() << 40
        schema = None
        for batch in batches:
            places = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            own = [pa.array(places[:, 0] + base), pa.array(places[:, 1]), pa.array(np.full(len(places), -1))]
            # Columns are added to the batch as it is, so ids aren't copied.
            made = pa.RecordBatch.from_arrays([*batch.columns, *own], names=placed_type.names)
            schema = made.schema
            yield made
        left = packer.still_open()
        if left:
            none = [pa.nulls(len(left), field.type) for field in schema]
            none[-3], none[-1] = pa.array([base + b for b in left]), pa.array(list(left.values()))
            yield pa.RecordBatch.from_arrays(none, names=placed_type.names)

    placed = settled(pieces.mapInArrow(first, placed_type), "packing_bins")

    def second(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values(["_open", "_bin"], ascending=False)
        packer, hosts, rows = BestFit(length, len(bins)), {}, []
        for number, used in zip(bins["_bin"], bins["_open"], strict=True):
            into, at = packer.place(used)
            rows.append((number, hosts.setdefault(into, number), at))
        return pd.DataFrame(rows, columns=["_bin", "_host", "_shift"])

    group = F.shiftright("_bin", 40 + 5).alias("_group")
    moved = (
        placed.filter("_open >= 0").select("_bin", "_open", group)
        .groupBy("_group").applyInPandas(second, "_bin long, _host long, _shift long")
    )
    return (
        placed.filter("_open < 0").join(moved, "_bin", "left")
        .select(*pieces.columns, F.coalesce("_host", "_bin").alias("sequence_id"),
                (F.col("_at") + F.coalesce("_shift", F.lit(0))).alias("offset"))
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                   length: int = SEQUENCE_LENGTH, keep_ids: bool = False) -> DataFrame:
    """All ``docs`` as pieces of packed sequences; see :func:`token_pieces` and :func:`pack`.

    Nothing is dropped: empty texts, copies and repeated ids are packed like
    any other row. Other columns are ignored. An empty table gives no pieces.
    """
    pieces = token_pieces(docs, tokenizer_path, id_column, text_column, length, keep_ids)
    return pack(settled(pieces, "packing_pieces"), length)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its ids in order; ``packed`` must hold ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
