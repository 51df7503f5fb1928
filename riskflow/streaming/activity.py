"""Recent merchant or card activity, used to enrich streaming events with a trailing count and amount.

Keyed state would route all events of a hot merchant, and its entire window, through one task. Activity is
therefore stored in a table alongside the checkpoint, and every micro-batch runs the same distributed operator
as the batch features.

The table consists of parts that each fall within one time slice and hold both event-level rows (``ticks``) and
per-key totals. A batch writes its ticks and compacts them with earlier parts of the same slice that cover no more
batches than the new part. It reads ticks only from parts at the window boundaries, and totals from those in
between. Expired parts are deleted.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.numbers import floor_to_multiple
from riskflow.functions.times import MICROS_PER_SECOND
from riskflow.operators.joins import join_lookup
from riskflow.operators.trailing import trailing_sums_of_micros
from riskflow.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)

_SLICES_PER_WINDOW = 12
_SUM_COLUMNS = ("count", "amount")


class _SlicePart(NamedTuple):
    """One version's data for one time slice: ``batches`` batches, with timestamps from ``first`` to ``last``."""

    version: int
    slice_start: int
    first: int
    last: int
    batches: int

    @property
    def name(self) -> str:
        return f"slice={self.slice_start}"


class RecentActivity:
    """Tracks ``count_<window_name>`` and ``amount_<window_name>`` per ``key`` over a trailing window of ``seconds``."""

    def __init__(
        self, store: VersionedFolder, key: str, window_name: str, seconds: int
    ):
        self._store = store
        self._key = key
        self._span_name = window_name
        self._seconds = seconds
        self._span = seconds * MICROS_PER_SECOND

    @contextmanager
    def enrich(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Record a cached batch and yield it with its features, evicting expired state after the block.

        Features are null when the key is null. ``out_of_order`` flags events older than an event from an earlier
        batch: they are missing from that event's features, and their own features may omit evicted activity.
        """
        events = batch_df.withColumn("instant", F.unix_micros("broker_timestamp"))
        event_time = F.col("instant")
        activity_df = events.filter(F.isnotnull(self._key))
        activity_df = activity_df.select(
            self._key,
            "instant",
            F.lit(1).cast("bigint").alias("count"),
            F.col("amt").alias("amount"),
        )
        version_dirs = self._store.versions()
        previous_parts = self._parts(version_dirs[batch_id - 1]) if batch_id else []
        is_out_of_order = (
            event_time < max(part.last for part in previous_parts)
            if previous_parts
            else F.lit(False)
        )
        min_time, max_time, out_of_order_count = activity_df.agg(
            F.min(event_time), F.max(event_time), F.count_if(is_out_of_order)
        ).first()
        if out_of_order_count:
            log.warning(
                "batch %d: %d events arrived out of order", batch_id, out_of_order_count
            )

        active_parts = (
            self._parts(version_dirs[batch_id])
            if batch_id in version_dirs
            else self._remember(activity_df, batch_id, max_time, previous_parts)
        )
        combined_df = (
            activity_df
            if min_time is None
            else self._with_earlier(activity_df, min_time, max_time, previous_parts)
        )
        sums_df = trailing_sums_of_micros(
            combined_df,
            self._key,
            "instant",
            self._span_name,
            self._seconds,
            _SUM_COLUMNS,
        )
        enriched_df = join_lookup(
            events, sums_df.drop(*_SUM_COLUMNS), [self._key, "instant"]
        )
        yield enriched_df.withColumn("out_of_order", is_out_of_order).drop("instant")

        for part in set(previous_parts) - set(active_parts):
            self._store.drop_child(part.version, part.name)
        self._store.keep_only({batch_id, *(part.version for part in active_parts)})

    def _with_earlier(
        self,
        activity_df: DataFrame,
        min_time: int,
        max_time: int,
        parts: list[_SlicePart],
    ) -> DataFrame:
        """Union the batch with its keys' history in the lookback window, aggregated by key and timestamp."""
        # Activity that falls within every event's window can be collapsed to a single timestamp.
        interior_parts = [
            part
            for part in parts
            if max_time - self._span <= part.first and part.last < min_time
        ]
        boundary_parts = [
            part
            for part in parts
            if part not in interior_parts and min_time - self._span <= part.last
        ]
        history_df = self._read(activity_df, interior_parts, boundary_parts).join(
            activity_df.select(self._key).distinct(), self._key, "left_semi"
        )
        event_time = F.col("instant")
        collapsed_time = F.when(
            event_time.between(max_time - self._span, min_time - 1), min_time - 1
        ).otherwise(event_time)
        grouped = activity_df.union(
            history_df.filter(event_time >= min_time - self._span)
        ).groupBy(self._key, collapsed_time.alias("instant"))
        return grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))

    def _remember(
        self,
        activity_df: DataFrame,
        batch_id: int,
        max_time: int | None,
        previous_parts: list[_SlicePart],
    ) -> list[_SlicePart]:
        """Commit the batch's unexpired activity with a manifest of all active parts, and return those parts."""
        end_times = [part.last for part in previous_parts] + (
            [] if max_time is None else [max_time]
        )
        cutoff = max(end_times, default=0) - self._span
        slice_start = floor_to_multiple(
            F.col("instant"), self._span // _SLICES_PER_WINDOW
        ).alias("slice")
        active_parts = [part for part in previous_parts if part.last >= cutoff]
        parts_to_compact = []
        bounds_df = (
            activity_df.filter(F.col("instant") >= cutoff)
            .groupBy(slice_start)
            .agg(F.min("instant"), F.max("instant"))
        )
        for row in bounds_df.collect():
            new_part = _SlicePart(batch_id, *row, batches=1)
            for old_part in sorted(
                (
                    part
                    for part in active_parts
                    if part.slice_start == new_part.slice_start
                ),
                reverse=True,
            ):
                if old_part.batches <= new_part.batches:
                    active_parts.remove(old_part)
                    parts_to_compact.append(old_part)
                    time_range = min(old_part.first, new_part.first), max(
                        old_part.last, new_part.last
                    )
                    new_part = _SlicePart(
                        batch_id,
                        new_part.slice_start,
                        *time_range,
                        old_part.batches + new_part.batches,
                    )
            active_parts.append(new_part)

        ticks_df = (
            activity_df.union(self._read(activity_df, [], parts_to_compact))
            .filter(F.col("instant") >= cutoff)
            .select("*", slice_start)
        )
        totals_df = ticks_df.groupBy(self._key, "slice").agg(
            F.max("instant").alias("instant"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        output_df = ticks_df.withColumn("kind", F.lit("ticks")).unionByName(
            totals_df.withColumn("kind", F.lit("totals"))
        )
        with self._store.publish(
            batch_id, json.dumps({"parts": active_parts})
        ) as version_dir:
            output_df.write.parquet(
                version_dir, mode="append", partitionBy=["slice", "kind"]
            )
        return active_parts

    def _parts(self, version_dir: str) -> list[_SlicePart]:
        return [
            _SlicePart(*values) for values in self._store.note(version_dir)["parts"]
        ]

    def _read(
        self,
        template_df: DataFrame,
        totals_parts: list[_SlicePart],
        ticks_parts: list[_SlicePart],
    ) -> DataFrame:
        version_dirs = self._store.versions()
        parts_by_kind = {"totals": totals_parts, "ticks": ticks_parts}
        paths = [
            f"{version_dirs[part.version]}/{part.name}/kind={kind}"
            for kind, parts in parts_by_kind.items()
            for part in parts
        ]
        return (
            template_df.sparkSession.read.schema(template_df.schema).parquet(*paths)
            if paths
            else template_df.limit(0)
        )
