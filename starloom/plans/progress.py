"""Watermark tracking for incremental feed loads.

A feed's watermark is the latest `received_at` and the highest landing sequence number processed so
far. A row is new if it exceeds either, so a late-arriving row with an old `received_at` is still
detected by its sequence number. Both predicates are pushed down to the Parquet scan to skip old files.

Parallel writers can write rows out of sequence. To detect these rows, the `<feed>_recent` table
records which of the last `LOOKBACK_WINDOW` sequence numbers have been processed. A row that falls
behind that window and does not exceed the `received_at` watermark is treated as already processed.

The `<feed>_loads` table logs the position each load reached, so that a watermark can be rolled back.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.model import Table
from starloom.operators.dedupe import new_rows, prefilter_by_keys
from starloom.plans.maintenance import delete_created_since
from starloom.session import run_concurrently
from starloom.sources.tables import Feed
from starloom.storage.checkpoints import materialize, materialize_to_parquet
from starloom.storage.warehouse import Transaction, Snapshot

LOOKBACK_WINDOW = 10_000_000

_FEED_WATERMARK_PREFIX = "feed/"


@dataclass(frozen=True)
class Backlog:
    """A feed's unprocessed rows, their date range, and the watermark to save after loading them."""

    feed: Feed
    count: int = 0
    days: tuple[date, date] | None = None
    mark: dict | None = None

    def mark_done(
        self, txn: Transaction, table: Table, load_time: datetime | Column
    ) -> None:
        """Record these rows as loaded into `table` at `load_time`. Truncating the table clears the watermark."""
        if not self.count:
            return
        feed_name, (received_col, sequence_col) = self.feed.name, self.feed.order[:2]
        processed_df = self.feed.rows.select(
            to_utc_timestamp_ntz(load_time),
            received_col,
            col(sequence_col).cast("bigint"),
        )
        processed_df = processed_df.toDF("created_at", "received_at", "_landing")
        load_log_df = processed_df.groupBy("created_at").agg(
            F.max("received_at").alias("received_at"),
            F.max("_landing").alias("landing"),
        )
        sequences_df, write_log = processed_df.drop("received_at"), txn.replace
        if txn.mark(_FEED_WATERMARK_PREFIX + feed_name):
            sequences_df, write_log = (
                sequences_df.unionByName(
                    txn.read(_recent(feed_name)), allowMissingColumns=True
                ),
                txn.append,
            )
        recent_df = sequences_df.where(
            col("_landing") > self.mark["landing"] - LOOKBACK_WINDOW
        ).distinct()
        run_concurrently(
            txn.spark,
            lambda: txn.replace(_recent(feed_name), recent_df),
            lambda: write_log(_loads(feed_name), load_log_df),
        )
        txn.set_mark(
            _FEED_WATERMARK_PREFIX + feed_name, self.mark | {"table": table.name}
        )


def find_backlog(
    snapshot: Snapshot, feed: Feed, cutoff: datetime | None = None
) -> Backlog:
    """Return the unprocessed rows of `feed`, optionally limited to those received before `cutoff`."""
    if len(feed.order) < 2:
        raise ValueError(
            f"To track {feed.name}, order it by a receipt time and a landing number"
        )
    received_col, sequence_col = feed.order[:2]
    received_at = col(received_col)
    sequence_number = col(sequence_col)
    watermark = snapshot.mark(_FEED_WATERMARK_PREFIX + feed.name)
    pending_df = feed.rows
    if watermark:
        watermark_ts = to_utc_timestamp_ntz(
            datetime.fromisoformat(watermark["received_at"])
        )
        pending_df = pending_df.where(
            (received_at > watermark_ts) | (sequence_number > watermark["landing"])
        )
    if cutoff:
        is_before_cutoff = received_at < to_utc_timestamp_ntz(cutoff)
        pending_df = pending_df.where(
            is_before_cutoff | (received_at <= watermark_ts)
            if watermark
            else is_before_cutoff
        )
    if watermark and snapshot.has(_recent(feed.name)):
        late_df = _find_late_rows(
            snapshot,
            feed.with_rows(feed.rows.where(received_at <= watermark_ts)),
            watermark,
        )
        pending_df = pending_df if late_df is None else pending_df.union(late_df)

    count, min_received_at, max_received_at, max_sequence = pending_df.selectExpr(
        "count(*)",
        f"string(min({received_col}))",
        f"string(max({received_col}))",
        f"max({sequence_col})",
    ).first()
    if not count:
        return Backlog(feed.with_rows(pending_df))
    date_range = (
        datetime.fromisoformat(min_received_at).date(),
        datetime.fromisoformat(max_received_at).date(),
    )
    # Defer rows that arrive during this load to the next one.
    pending_df = pending_df.where(sequence_number <= max_sequence)
    if watermark:
        max_received_at = max(
            max_received_at, watermark["received_at"], key=datetime.fromisoformat
        )
        max_sequence = max(max_sequence, watermark["landing"])
    # A cleared or rolled-back watermark replays rows whose reject records are still stored.
    is_replay = watermark is not None and (not watermark or "rewound_from" in watermark)
    new_watermark = (watermark or {}) | {
        "received_at": max_received_at,
        "landing": max_sequence,
    }
    return Backlog(
        replace(feed, rows=pending_df, unread=not is_replay),
        count,
        date_range,
        new_watermark,
    )


def rewind_watermarks(
    txn: Transaction, table: Table, restore_point: datetime, lost_rows: bool
) -> None:
    """Roll back the feed watermarks of `table` to before `restore_point`. If `lost_rows`, clear its other marks."""
    for key, watermark in txn.marks_on(table).items():
        feed_name = key.removeprefix(_FEED_WATERMARK_PREFIX)
        if not txn.has(_loads(feed_name)):
            if lost_rows:
                txn.set_mark(key, {})
        elif delete_created_since(txn, _loads(feed_name), restore_point):
            delete_created_since(txn, _recent(feed_name), restore_point)
            max_received_at, max_sequence = (
                txn.read(_loads(feed_name))
                .selectExpr("string(max(received_at))", "max(landing)")
                .first()
            )
            restored_position = {
                "received_at": max_received_at,
                "landing": max_sequence,
                "rewound_from": _get_max_sequence_number(watermark),
            }
            txn.set_mark(key, watermark | restored_position if max_received_at else {})


def _find_late_rows(
    snapshot: Snapshot, feed: Feed, watermark: dict
) -> DataFrame | None:
    """Return unprocessed rows behind the watermark, or None if there are none.

    Their sequence numbers are identified first to avoid shuffling already processed rows.
    """
    sequence_number = col(feed.order[1])
    lookback_df = feed.rows.where(
        (sequence_number > _get_max_sequence_number(watermark) - LOOKBACK_WINDOW)
        & (sequence_number <= watermark["landing"])
    )
    candidates_df = lookback_df.withColumn("_landing", sequence_number)
    late_sequences_df, count = materialize_to_parquet(
        new_rows(
            candidates_df.select("_landing"),
            snapshot.read(_recent(feed.name)),
            ["_landing"],
        )
    )
    if not count:
        return None
    return materialize(
        prefilter_by_keys(candidates_df, late_sequences_df, "_landing")
        .join(late_sequences_df, "_landing", "left_semi")
        .drop("_landing")
    )


def _get_max_sequence_number(watermark: dict) -> int:
    """Return the highest sequence number ever processed, which determines how far `<feed>_recent` was pruned."""
    return max(
        watermark["landing"], watermark.get("rewound_from", watermark["landing"])
    )


def _recent(feed_name: str) -> Table:
    return Table(
        f"{feed_name}_recent", {"_landing": "BIGINT", "created_at": "TIMESTAMP_NTZ"}
    )


def _loads(feed_name: str) -> Table:
    return Table(
        f"{feed_name}_loads",
        {
            "created_at": "TIMESTAMP_NTZ",
            "received_at": "TIMESTAMP_NTZ",
            "landing": "BIGINT",
        },
    )
