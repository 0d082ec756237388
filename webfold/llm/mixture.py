"""Mixing sources to target weights, with DataFrame functions only.

Each source's words, document after document, are one stream cut into blocks
of fixed length.  How many blocks of each source an output shard gets is
a multinomial draw, the slots so drawn are numbered per source, and
a keyed pseudorandom permutation turns slot numbers into block numbers: every
block is used once before any is used again.  A join on the block number
brings the blocks in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webfold.llm.words import WORD
from webfold.operators.tables import write_table
from webfold.session import scratch_path

#: Weights of the sources in order, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most so often.
MOST = 3
#: Words in a block, blocks in an output shard, documents numbered together.
BLOCK, SHARD, GROUP = 128, 8192, 2_000
#: Rounds of the permutation.
ROUNDS = 12


def permuted(x: Column, n: Column, *key: Column) -> Column:
    """Position of ``x`` in a keyed pseudorandom permutation of 0..n-1 (swap-or-not shuffle).

    Every round pairs x with ``k - x mod n`` and swaps the two or not by a hash
    of the larger, which is a permutation for any n.
    """
    def turn(at: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, r), n) - at, n)
        swap = F.pmod(F.xxhash64(*key, r, F.greatest(at, other), n), F.lit(2)) == 1
        return F.when(swap, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), turn)


def source_targets(sized: DataFrame) -> DataFrame:
    """Words wanted of each source, one row per source:
    ``(source, source_no, source_size, target, length, blocks)``.

    Sources in code-point order, null last, share all words by weight; what
    would exceed ``MOST`` times a source goes to the others by weight, until no source is above.
    A source has ``blocks`` blocks of ``length`` words, the last of them shorter by less than one word a block
    where it can be.  Sources are numbered by a distributed sort and only sums reach the driver,
    so there may be as many as documents.
    """
    spark = sized.sparkSession
    placed = write_table(sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                         .orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()),
                         scratch_path(spark, "sources"))
    part = F.shiftrightunsigned("at", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.col("first") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("source_no") - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = write_table(placed.withColumn("part", part).join(firsts, "part").withColumn("source_no", number)
                          .select("source", "source_no", "source_size", weight.alias("weight")), scratch_path(spark, "sources"))
    most, level = MOST * F.col("source_size"), 0.0
    while True:
        full = most <= F.col("weight") * level
        total, taken, rest = sources.agg(F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = ((total or 0) - (taken or 0)) / rest if rest else level
        if higher <= level:
            break
        level = higher
    some = lambda n: F.greatest(F.ceil(n), F.lit(1))
    length = some(F.col("source_size") / some(F.col("source_size") / BLOCK))
    return sources.select("source", "source_no", "source_size",
                          F.least(most.cast("double"), F.col("weight") * F.lit(level)).alias("target"),
                          length.alias("length")) \
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))


def _placed(sized: DataFrame, targets: DataFrame, docs: int) -> DataFrame:
    """Add each document's first word position in its source's stream (sums within bounded groups, then over groups).

    Groups and order follow a hash of the document, not where its row happens to be stored."""
    groups = docs // GROUP + 1
    grouped = sized.join(targets, sized["source"].eqNullSafe(targets["source"])) \
        .select("row", "key", "size", "source_no", "length", F.pmod("key", F.lit(groups)).alias("part"))
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    sums = grouped.groupBy("source_no", "part").agg(F.sum("size").alias("words")) \
        .select("source_no", "part", F.coalesce(F.sum("words").over(earlier(["source_no"], ["part"])), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("size").over(earlier(["source_no", "part"], ["key", "row"])), F.lit(0))
    return grouped.withColumn("inside", inside).join(sums, ["source_no", "part"]) \
        .select("row", "size", "source_no", "length", (F.col("base") + F.col("inside")).alias("start"))


def draw_blocks(targets: DataFrame, seed: int = 7) -> DataFrame:
    """Blocks of the mix: ``(shard, source_no, slot, block, words)``.

    A source fills as many slots as its target needs; of the last one only the ``words`` that are still
    wanted.  Every slot draws its output shard, so a source's counts over the shards are one multinomial
    draw.  Slot numbers turn into block numbers by the source's permutation, anew for each time round.
    """
    rounds = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    wanted = targets.where("source_size > 0").withColumn("rounds", rounds).withColumn("rest", rest) \
        .withColumn("whole", F.col("rounds") * F.col("blocks") + F.floor(F.col("rest") / F.col("length"))) \
        .withColumn("part", F.round(F.col("rest") % F.col("length")).cast("long")) \
        .withColumn("slots", F.col("whole") + (F.col("part") > 0).cast("long")).where("slots > 0")
    total = wanted.agg(F.sum("slots")).first()[0] or 0
    run = 4 * SHARD
    slots = wanted.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / run)))) \
        .repartition(total // run + 1, "source_no", "run") \
        .withColumn("slot", F.explode(F.sequence(F.col("run") * run, F.least((F.col("run") + 1) * run, F.col("slots")) - 1)))
    shard = F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(total // SHARD + 1))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select(shard.alias("shard"), "source_no", "slot", permuted(
        F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), turn).alias("block"),
        F.when(F.col("slot") < F.col("whole"), F.col("length")).otherwise(F.col("part")).alias("words"), "length")


def taken_spans(placed: DataFrame, drawn: DataFrame) -> DataFrame:
    """Word spans of documents that the mix takes: ``(row, first, n, times, more)``, first word from 0.

    ``n`` words from ``first`` on are taken ``times`` times, and the first ``more`` of them once more.
    """
    whole = F.col("words") == F.col("length")
    times = drawn.groupBy("source_no", "block").agg(F.count(F.when(whole, 1)).alias("times"),
                                                    F.coalesce(F.max(F.when(~whole, F.col("words"))), F.lit(0)).alias("part"))
    end, number = F.col("start") + F.col("size"), lambda word: F.floor(word / F.col("length"))
    spans = placed.where("size > 0").withColumn("block", F.explode(F.sequence(number(F.col("start")), number(end - 1))))
    edge = F.col("block") * F.col("length")
    first, last = F.greatest(F.col("start"), edge), F.least(end, edge + F.col("length"))
    return spans.join(times, ["source_no", "block"]).select(
        "row", (first - F.col("start")).alias("first"), (last - first).alias("n"), "times",
        F.greatest(F.least(last, edge + F.col("part")) - first, F.lit(0)).alias("more"))


def _sized(docs: DataFrame) -> DataFrame:
    """What the mix needs of ``row, doc_id, source, text``; the key depends on nothing but the document."""
    return write_table(docs.select("row", F.xxhash64("doc_id", "source", "text").alias("key"), "doc_id", "source",
                                   word_count(F.col("text")).alias("size")), scratch_path(docs.sparkSession, "sized"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """What the mix takes of every document: ``(doc_id, size, source_size, target, taken)``, one row per input row.

    ``taken`` counts repeated words each time and never exceeds ``MOST`` times
    the size.  Blank and null texts have size 0 and give nothing; a null
    source is a source of its own; repeated rows count as separate documents;
    other columns are ignored.  The same rows give the same mix, however they are stored.
    """
    spark = docs.sparkSession
    sized = _sized(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"))
    targets = write_table(source_targets(sized), scratch_path(spark, "targets"))
    spans = taken_spans(_placed(sized, targets, sized.count()), draw_blocks(targets, seed))
    taken = spans.groupBy("row").agg(F.sum(F.col("n") * F.col("times") + F.col("more")).alias("taken"))
    return sized.join(taken, "row", "left") \
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document that is taken k times at most gives k rows, each with the words taken
    that time in their order (the unchanged text where all are); documents
    of which nothing is taken go.  ``n_chars``, if there, follows the text.
    """
    spark = docs.sparkSession
    kept = write_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                       scratch_path(spark, "numbered"))
    sized = _sized(kept.select("row", "doc.doc_id", "doc.source", "doc.text"))
    targets = write_table(source_targets(sized), scratch_path(spark, "targets"))
    spans = taken_spans(_placed(sized, targets, sized.count()), draw_blocks(targets, seed)) \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "n", "times", "more"))).alias("spans"))
    last = F.array_max(F.transform("spans", lambda s: s["times"] + (s["more"] > 0).cast("int")))
    now = lambda s: F.when(s["times"] >= F.col("turn"), s["n"]).when(s["times"] + 1 == F.col("turn"), s["more"]).otherwise(0)
    turns = spans.where(last > 0).withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), last))).select("row", F.filter(
        F.transform("spans", lambda s: F.struct(s["first"].alias("first"), now(s).alias("n"))), lambda s: s["n"] > 0).alias("spans"))
    whole = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["n"]) == word_count(F.col("doc.text"))
    parts = F.split(F.col("doc.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.transform("spans", lambda s: F.array_join(
        F.slice(F.col("parts"), (s["first"] + 1).cast("int"), s["n"].cast("int")), ""))
    text = F.when(F.col("whole"), F.col("doc.text")).otherwise(F.trim(F.array_join(cut, "")))
    out = kept.join(turns, "row").withColumn("whole", whole) \
        .withColumn("parts", F.when(~F.col("whole"), parts)).withColumn("mixed", text)
    own = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return out.select(*[own.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
