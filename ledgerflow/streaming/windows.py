"""Word counts over trailing windows of a message stream, with every window delivered.

Windows close once no message may still belong to them. When a stream is drained, its last windows
would wait for later messages to close them; here they can be read at any time from the counts that
are stored so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.words import pane_windows, word_panes, words
from .jobs import _trigger
from .store import BatchStore

#: Before any time that a message can have, in microseconds.
NEVER = -(1 << 62)


def word_window_stream(lines: DataFrame, path: str, checkpoint: str, length_s: int = 600, slide_s: int = 2,
                       lateness_s: int = 7 * 86_400, every: str | None = None) -> StreamingQuery:
    """Count the words of ``lines`` (``ts, value``) in trailing windows that end every ``slide_s``.

    Each batch stores its counts per slide and then the windows that it completes: those that end
    ``lateness_s`` or more before the newest message. Messages later than that miss the windows
    already written. A batch tried again replaces its first attempt.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch.sparkSession, path)
        batch.persist()
        try:
            newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
            panes = word_panes(words(batch, keep=("ts",)), slide_s)
            closed, every_pane = NEVER, panes
            if store.batches():
                closed = closed_until(store, batch_id - 1)
                every_pane = panes.unionByName(store.read("panes", batch_id - 1).drop("batch_id"))
            until = max(closed, NEVER if newest is None else newest - lateness_s * 1_000_000)
            store.write(batch_id, panes=panes,
                        windows=pane_windows(open_panes(every_pane, closed, length_s), length_s, slide_s, closed, until),
                        closed=batch.sparkSession.createDataFrame([(until,)], "until long"))
        finally:
            batch.unpersist()

    return _trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), every).start()


def closed_until(store: BatchStore, batch_id: int | None = None) -> int:
    """The end of the last window written, in microseconds."""
    return store.read("closed", batch_id).agg(F.coalesce(F.max("until"), F.lit(NEVER))).first()[0]


def open_panes(panes: DataFrame, closed: int, length_s: int) -> DataFrame:
    """Those of ``panes`` that windows after ``closed`` can cover."""
    return panes.where(F.col("pane") >= closed - length_s * 1_000_000)


def all_word_windows(store: BatchStore, length_s: int = 600, slide_s: int = 2) -> DataFrame:
    """Every window so far: those written, and the open ones from the counts they have by now."""
    closed = closed_until(store)
    panes = open_panes(store.read("panes").drop("batch_id"), closed, length_s)
    return store.read("windows").drop("batch_id").unionByName(pane_windows(panes, length_s, slide_s, after=closed))
