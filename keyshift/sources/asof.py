"""As-of join: the state of a key at the time of each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyshift.sources.history import HistorySpec

DAY = 86_400


def states_at(events: DataFrame, at: str, history: DataFrame, spec: HistorySpec,
              span_seconds: int = DAY) -> DataFrame:
    """``events`` with ``state``: the last change of the event's key at or before its time ``at``.

    ``state`` has the commit time, sequence, tombstone and image columns of ``spec``, and is NULL
    where a key has no change by then. Each event gives one row.

    A key's timeline is cut into spans, and each span starts with the last change before it. So the
    sort that lines up events and changes is dealt by key and span, and a hot key's rows spread over
    as many tasks as its history has spans. What is carried from span to span has at most one row
    per key and span.
    """
    def span(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / span_seconds).alias("_span")

    seq = F.col(f"state.{spec.seq}")
    changes = history.select(
        *spec.key, span(F.col(spec.commit_ts)), F.col(spec.commit_ts).alias("_at"),
        F.struct(spec.commit_ts, spec.seq, spec.tombstone, *spec.image).alias("state"))
    points = events.select(*spec.key, span(F.col(at)), F.col(at).alias("_at"),
                           F.struct("*").alias("_event"))

    last = changes.groupBy(*spec.key, "_span").agg(
        F.max_by("state", F.struct(F.col("_at"), seq)).alias("_last"), F.lit(False).alias("_used"))
    used = points.select(*spec.key, "_span").distinct().withColumn("_used", F.lit(True))
    earlier = Window.partitionBy(*spec.key).orderBy("_span").rangeBetween(
        Window.unboundedPreceding, -1)
    openings = (last.unionByName(used, allowMissingColumns=True)
                .withColumn("state", F.last("_last", ignorenulls=True).over(earlier))
                .where(F.col("_used") & F.col("state").isNotNull())
                .drop("_last", "_used"))

    # an opening has no time and comes first; a change at the event's own time comes before it
    so_far = (Window.partitionBy(*spec.key, "_span")
              .orderBy(F.col("_at").asc_nulls_first(), F.col("_event").isNotNull(), seq)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = (changes.unionByName(openings, allowMissingColumns=True)
                .unionByName(points, allowMissingColumns=True))
    return (timeline.withColumn("_state", F.last("state", ignorenulls=True).over(so_far))
            .where(F.col("_event").isNotNull())
            .select("_event.*", F.col("_state").alias("state")))
