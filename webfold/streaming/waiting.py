"""Messages that wait for the list facts of their thread, as keyed streaming state.

A forum post needs its thread page and the thread's row on a topic list.  The two may be
captured any time apart.  Per thread, the state keeps the latest list row and
every message.  A message is passed on once its thread has a list row, and
again only when that row changes what its post shows: an opening post shows all of it,
a comment only the topic's id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Rows passed on at a time.
STEP = 2000
#: Input rows: ``body`` is a message, or the list facts where ``topic_id`` says which topic they name.
ROWS = "thread_key long, capture_seq long, position int, listed boolean, opening boolean, topic_id string, body string"
READY = "thread_key long, capture_seq long, position int, body string, facts string"


class WaitForFacts(StatefulProcessor):
    """State of one thread: its latest list facts, its opening messages and its comments."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.facts = handle.getValueState("facts", "capture_seq long, position int, topic_id string, body string")
        place, body = "capture_seq long, position int", "body string"
        self.held = {True: handle.getMapState("openings", place, body), False: handle.getMapState("comments", place, body)}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = now = self.facts.get() if self.facts.exists() else None
        new = {True: {}, False: {}}
        for part in rows:
            for r in part.itertuples(index=False):
                place = int(r.capture_seq), int(r.position)
                if r.listed:
                    if now is None or place > tuple(now[:2]):
                        now = (*place, r.topic_id, r.body)
                elif not self.held[r.opening].containsKey(place) or self.held[r.opening].getValue(place)[0] != r.body:
                    self.held[r.opening].updateValue(place, (r.body,))
                    new[r.opening][place] = r.body
        if now is None:
            return
        if now != before:
            self.facts.update(now)
        changed = {True: before is None or now[2:] != before[2:], False: before is None or now[2] != before[2]}
        found = []
        for opening in (True, False):
            messages = ((p, v[0]) for p, v in self.held[opening].iterator()) if changed[opening] else new[opening].items()
            for place, body in messages:
                found.append((key[0], *place, body, now[3]))
                if len(found) == STEP:
                    yield pd.DataFrame(found, columns=["thread_key", "capture_seq", "position", "body", "facts"])
                    found = []
        if found:
            yield pd.DataFrame(found, columns=["thread_key", "capture_seq", "position", "body", "facts"])

    def close(self) -> None:
        pass


def ready_messages(listed: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages to write after each micro-batch, with their thread's list facts.

    ``listed`` holds ``thread_key, capture_seq, position, t`` (see :func:`webfold.operators.forum.list_facts`) and
    ``messages`` the rows of :func:`webfold.operators.forum.run_messages`, both streams.  Returns ``thread_key,
    capture_seq, position, body, facts``, the last two as JSON.  Rows without a thread are left out; a row
    delivered twice changes nothing.  Needs the RocksDB state store.
    """
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    place = ["thread_key", "capture_seq", "position"]
    facts = listed.select(*place, F.lit(True).alias("listed"), F.lit(False).alias("opening"),
                          F.col("t.post_id").alias("topic_id"), F.to_json("t", exact).alias("body"))
    held = messages.select(*place, F.lit(False).alias("listed"), F.col("message_no").eqNullSafe("#1").alias("opening"),
                           F.lit(None).cast("string").alias("topic_id"), F.to_json(F.struct("*"), exact).alias("body"))
    return facts.unionByName(held).where("thread_key is not null").groupBy("thread_key") \
        .transformWithStateInPandas(WaitForFacts(), READY, outputMode="Update", timeMode="None")
