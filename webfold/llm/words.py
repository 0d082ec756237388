"""Words and folds shared by the text jobs.

A word is a run of bytes other than space and tab to carriage return, after
lower-casing A-Z only; ``bytes.split`` and ``bytes.lower`` do exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def text_words(text: str | None) -> list[bytes]:
    """Words of one text; null and blank texts have none."""
    return (text or "").encode("utf-8", "replace").lower().split()


def fold(doc_id, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``folds`` (null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0)).cast("int")
