"""Small tables that the tests build; all texts and pages are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "th an ing ou re tion sh ble er nd st ly".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def documents(spark, texts, sources=None, extra=False):
    """One document for each text, ids from 0; ``extra`` adds columns whose names the jobs use themselves."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    if extra:
        for name in ("row", "fp", "score", "size", "key", "node", "component", "target", "start", "label"):
            df = df.withColumn(name, F.lit("x"))
    return df


def odd_texts(rng: random.Random) -> list:
    """Null, empty, blank, one word, repeated rows and a very long text."""
    same = sentence(rng, 40)
    return [None, "", " \t\n", "word", same, same, same, sentence(rng, 40_000), "   x", "é" * 50]
