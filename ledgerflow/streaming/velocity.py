"""Alerts on payers that suddenly send far more transfers than they usually do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.parse import ingest_transfers
from .jobs import _trigger, transfer_stream_lines

SLOT_MINUTES = 10
SLOTS = 60 // SLOT_MINUTES


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up equal payers and slots before the shuffle, so a busy payer sends few rows."""
    for batch in batches:
        found = pa.table(batch).group_by(["payer_key", "slot"]).aggregate([("n", "sum")])
        yield from found.rename_columns(["payer_key", "slot", "n"]).to_batches()


def busy_windows(slots: np.ndarray, counts: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Window ends (in slots), transfers in the hour before them, and the median hourly count.

    ``slots`` are sorted ten-minute slots with their ``counts``. Only windows with more than
    ``factor`` times the median of the hours that hold transfers are returned.
    """
    _, hour = np.unique(slots // SLOTS, return_inverse=True)
    median = float(np.median(np.bincount(hour, counts)))
    ends = np.unique(slots[:, None] + np.arange(1, SLOTS + 1))
    total = np.r_[0, np.cumsum(counts)]
    sums = total[np.searchsorted(slots, ends)] - total[np.searchsorted(slots, ends - SLOTS)]
    busy = sums > factor * median
    return ends[busy], sums[busy], median


def _update(factor: float):
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        slots, counts, version = state.get if state.exists else ([], [], 0)
        known = dict(zip(slots, counts))
        for chunk in chunks:
            for slot, n in zip(chunk["slot"].tolist(), chunk["n"].tolist()):
                known[slot] = known.get(slot, 0) + n
        order = sorted(known)
        counts = [known[s] for s in order]
        ends, sums, median = busy_windows(np.array(order), np.array(counts), factor)
        told = len(ends) > 0 or version > 0     # without alerts so far, there are none to take back
        state.update((order, counts, version + told))
        if told:
            ends, sums = (ends, sums) if len(ends) else ([0], [0])
            yield pd.DataFrame({"payer_key": key[0], "version": version + 1, "slot": ends, "transfers": sums, "median_hourly": median})
    return update


def velocity_alert_stream(msgs: DataFrame, out: str, checkpoint: str, factor: float = 3,
                          dedupe: bool | str = True, every: str | None = None) -> StreamingQuery:
    """Per payer, the hours (ending every ten minutes) with over ``factor`` times its median hour.

    State holds each payer's transfers per ten minutes. Every batch that touches a payer with alerts,
    now or before, appends its alerts anew under a higher version, so late messages can raise alerts
    and take them back; ``current_alerts`` reads those that stand.
    """
    sent = ingest_transfers(transfer_stream_lines(msgs, dedupe), amount_needed=False).select(
        F.col("src_key").alias("payer_key"),
        F.floor(F.unix_micros("ts") / (SLOT_MINUTES * 60_000_000)).cast("long").alias("slot"), F.lit(1).cast("long").alias("n"))
    alerts = sent.mapInArrow(_combine, "payer_key string, slot long, n long").groupBy("payer_key").applyInPandasWithState(
        _update(factor), "payer_key string, version long, slot long, transfers long, median_hourly double",
        "slots array<bigint>, counts array<bigint>, version bigint", "append", "NoTimeout")
    w = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    return _trigger(w, every).start()


def current_alerts(written: DataFrame) -> DataFrame:
    """``payer_key, window_end, transfers, median_hourly`` of the newest version of every payer."""
    newest = written.groupBy("payer_key").agg(F.max("version").alias("version"))
    return (written.join(newest, ["payer_key", "version"]).where("transfers > 0")
            .select("payer_key", F.timestamp_seconds(F.col("slot") * SLOT_MINUTES * 60).alias("window_end"),
                    "transfers", "median_hourly"))
