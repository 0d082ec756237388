"""Which members a forum revolves around: a random walk from repliers to topic authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfold.operators.tables import write_table
from webfold.session import scratch_path

KEY = ["platform", "user_id"]


def reply_weights(posts: DataFrame) -> DataFrame:
    """``(platform, user_id, to, w)``: replies from one member to topics of another.

    Comments are counted by topic and author first, so a hot topic joins as few rows.
    """
    comments = posts.where("topic_type = 'comment'").groupBy("platform", "topic_id", "user_id").agg(F.count("*").alias("n"))
    topics = posts.where("topic_type = 'topic'").groupBy("platform", "topic_id", F.col("user_id").alias("to")) \
        .agg(F.count("*").alias("topics"))
    return comments.join(topics, ["platform", "topic_id"]).where("user_id <> to") \
        .groupBy(*KEY, "to").agg(F.sum(F.col("n") * F.col("topics")).alias("w"))


def member_influence(posts: DataFrame, follow: float = 0.85, close: float = 1e-6, steps: int = 5) -> DataFrame:
    """Score of every member of every platform: ``(platform, user_id, replies, score)``; scores of a platform add up to 1.

    With chance ``follow`` the walk goes from a member to one the member replied to
    (to anyone, if there is none), else to anyone.  Every ``steps`` steps the scores are
    written to the shared folder, until no score changes by more than ``close`` of itself in a step.
    """
    spark = posts.sparkSession
    weights = write_table(reply_weights(posts), scratch_path(spark, "reply_weights"))
    out = weights.groupBy(*KEY).agg(F.sum("w").alias("all"))
    links = write_table(weights.join(out, KEY).select(*KEY, "to", (F.col("w") / F.col("all")).alias("share")),
                        scratch_path(spark, "reply_shares"))
    people = posts.select(*KEY).distinct()
    counts = people.groupBy("platform").agg(F.count("*").alias("members"))
    got = weights.groupBy("platform", F.col("to").alias("user_id")).agg(F.sum("w").alias("replies"))
    members = write_table(
        people.join(counts, "platform").join(got, KEY, "left").join(out, KEY, "left")
        .select(*KEY, "members", F.coalesce("replies", F.lit(0)).alias("replies"), F.col("all").isNull().alias("silent")),
        scratch_path(spark, "members"))

    def step(scores: DataFrame) -> DataFrame:
        received = scores.join(links, KEY).groupBy("platform", F.col("to").alias("user_id")) \
            .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        idle = scores.groupBy("platform").agg(F.sum(F.when(F.col("silent"), F.col("score")).otherwise(0.0)).alias("idle"))
        score = (1 - follow + follow * F.col("idle")) / F.col("members") + follow * F.coalesce("received", F.lit(0.0))
        return scores.join(received, KEY, "left").join(idle, "platform") \
            .select(*KEY, "members", "replies", "silent", F.col("score").alias("before"), score.alias("score"))

    scores = members.withColumn("score", 1 / F.col("members"))
    while True:
        for _ in range(steps):
            scores = step(scores)
        scores = write_table(scores, scratch_path(spark, "scores"))
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        if change is None or change <= close:
            return scores.select(*KEY, "replies", "score")
