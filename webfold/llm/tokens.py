"""Byte-level BPE ids of whole texts with the tiktoken library, and back to bytes.

The rank file is a parameter; it is read once per Python worker.  Texts beyond
``LONG`` characters are cut where the split pattern can't match across: before
a white-space character that follows another character.  Very long runs of
white space, which the library's pattern matcher can't take, are passed as
the single pieces that the pattern would make of them.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the text is split before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as \s in PATTERN means it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG = 1 << 16
#: Texts whose ids are held together.
ROWS = 256
_RUN = re.compile(f"[{SPACE}]{{4096,}}")
_ODD = re.compile(f"[{SPACE}]")
_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(ranks.values()) + 1
        self._spaced = [rank for token, rank in ranks.items() if token[:1] == b" "]
        self._is_spaced = np.zeros(self.size, bool)
        self._is_spaced[self._spaced] = True
        self._by_pattern = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def begins(self) -> list[int]:
        """Ids whose bytes begin with a space."""
        return self._spaced

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null is the empty text."""
        text = text or ""
        if len(text) <= LONG:
            return np.array(self._by_pattern.encode_ordinary(text), "<u4")
        parts, at = [], 0
        for run in _RUN.finditer(text):
            parts += self._cut(text[at:run.start()])
            at = run.end() - (run.end() < len(text))  # the last one goes with what follows
            parts.append(np.array(self._whole.encode_ordinary(text[run.start():at]), "<u4"))
        return np.concatenate(parts + self._cut(text[at:]))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a space before it, one after another, and the number of ids of each word.

        Words hold no plain space.  The split pattern never joins two words, so all are encoded as one text, and ids
        whose bytes begin with a space tell the words apart.  Words with other white space, which the pattern may
        join to the space after them, are encoded one by one.
        """
        apart = [i for i, w in enumerate(words) if not w.isascii() and _ODD.search(w)]
        whole = words.copy()
        for i in apart:
            whole[i] = "x"
        ids = self.encode("".join(f" {w}" for w in whole))
        first = np.flatnonzero(self._is_spaced[ids])
        if apart:
            parts = np.split(ids, first[1:])
            for i in apart:
                parts[i] = self.encode(" " + words[i])
            return np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, np.diff(first, append=len(ids))

    def _cut(self, text: str) -> list[np.ndarray]:
        parts, at = [np.array([], "<u4")], 0
        while at < len(text):
            cut = _CUT.search(text, at + LONG)
            end = cut.start() if cut else len(text)
            parts.append(np.array(self._by_pattern.encode_ordinary(text[at:end]), "<u4"))
            at = end
        return parts

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes behind the ids; not always valid UTF-8 where ids were cut."""
        return self._by_pattern.decode_bytes(ids.tolist())


@lru_cache(maxsize=4)
def codec(rank_file: str) -> Codec:
    return Codec(rank_file)


def default_rank_file() -> str:
    """The multi-language byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row; null and empty texts have no ids."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(lambda batches: encoded_batches(batches, rank_file), schema) \
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def encoded_batches(batches: Iterable[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """``(doc_id, ids)`` of batches of ``(doc_id, text)``, at most :data:`ROWS` rows at a time.

    The ids of a text take more memory than the text, so those of a whole batch are never held together.
    """
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            names, texts = whole.slice(at, ROWS).columns
            ids = [codec(rank_file).encode(t.as_py()).astype("i4") for t in texts]
            yield pa.record_batch([names, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, bytes)`` from rows of :func:`encode`; null ids decode to no bytes."""
    @F.pandas_udf("binary")
    def raw(ids: pd.Series) -> pd.Series:
        return pd.Series([b"" if x is None else codec(rank_file).decode(np.asarray(x)) for x in ids], dtype=object)

    return encoded.select("doc_id", raw("ids").alias("bytes"))


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids, and report both by checksum.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, one row per
    input row.  Ids and bytes never leave the task, so the result stays small.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def sums(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = codec(rank_file).encode(text)
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                         hashlib.sha256(codec(rank_file).decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("doc_id"), sums(F.col(text_col)).alias("s")).select("doc_id", "s.*")
