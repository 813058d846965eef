"""Point-in-time reads over a change-history table.

A history table holds one row per committed change of a keyed table: the key, the commit time, a
sequence that orders changes sharing a commit time, a tombstone flag and the full row image. The
state at time T keeps, per key, the change with the greatest (commit time, sequence) at or before T;
the key is live when that change is not a tombstone. Ranking happens before tombstones are dropped,
otherwise a deleted key would come back with an older image.

The latest change per key is found with ``max_by`` in a grouped aggregate, so partial aggregation
collapses a hot key to one row per input partition before the shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RFC3339 = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$")


def parse_read_time(text: str | datetime, now: datetime | None = None,
                    retention: timedelta | None = None) -> datetime:
    """Parse an RFC 3339 read time (``Z`` or an offset) that lies in the past.

    Digits beyond microseconds are dropped. Raises ``ValueError`` for other text, a future time, or
    a time older than ``retention`` when given.
    """
    if isinstance(text, datetime):
        ts = text if text.tzinfo else text.replace(tzinfo=timezone.utc)
    else:
        m = _RFC3339.match(text or "")
        if not m:
            raise ValueError(f"read time is not RFC 3339: {text!r}")
        y, mo, d, h, mi, s, frac, zone = m.groups()
        micros = int((frac or "0")[:6].ljust(6, "0"))
        tz = timezone.utc if zone == "Z" else timezone(
            (1 if zone[0] == "+" else -1) * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
        ts = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=tz)
    now = now or datetime.now(timezone.utc)
    if ts > now:
        raise ValueError(f"read time is in the future: {text!r}")
    if retention is not None and ts < now - retention:
        raise ValueError(f"read time is older than the retention period: {text!r}")
    return ts.astimezone(timezone.utc)


@dataclass(frozen=True)
class HistorySpec:
    """Layout of a change-history table.

    ``starts`` is the earliest time it can be read at, by default that of its first change.
    ``logged_at`` names the column with the time when a change arrived, if it can be late.
    """

    table: str
    key: tuple[str, ...]
    image: tuple[str, ...]
    commit_ts: str = "commit_ts"
    seq: str = "change_seq"
    tombstone: str = "deleted"
    starts: datetime | None = None
    logged_at: str | None = None

    @property
    def order(self) -> Column:
        return F.struct(F.col(self.commit_ts), F.col(self.seq))


def latest_changes(history: DataFrame, spec: HistorySpec, as_of: datetime | None = None,
                   after: datetime | None = None) -> DataFrame:
    """Per key, the last change committed in ``(after, as_of]``.

    Columns: key, ``commit_ts``, ``seq``, tombstone and image. Exact duplicate records are
    identical, so whichever copy wins is the same change.
    """
    h = history
    if as_of is not None:
        h = h.where(F.col(spec.commit_ts) <= F.lit(as_of))
    if after is not None:
        h = h.where(F.col(spec.commit_ts) > F.lit(after))
    carried = [spec.commit_ts, spec.seq, spec.tombstone, *spec.image]
    latest = h.groupBy(*spec.key).agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), spec.order).alias("_last"))
    return latest.select(*spec.key, *[F.col(f"_last.{c}").alias(c) for c in carried])


def trimmed(history: DataFrame, spec: HistorySpec, start: datetime) -> DataFrame:
    """The changes that reads from ``start`` on need, each once: all later ones, and per key the one
    that gives its state at ``start``, unless it is a tombstone."""
    early = F.col(spec.commit_ts) <= F.lit(start)
    last = (history.where(early).groupBy(*spec.key)
            .agg(F.max_by(F.struct(F.col(spec.seq), is_tombstone(spec).alias("dead")), spec.order)
                 .alias("_last"))
            .where(~F.col("_last.dead"))
            .select(*spec.key, F.col(f"_last.{spec.seq}").alias(spec.seq)))
    one = [*spec.key, spec.seq]  # changes of one job share their number
    kept = history.where(early).join(last, one, "left_semi")
    return (kept.unionByName(history.where(~early)).dropDuplicates(one)
            .select(*history.columns))


def is_tombstone(spec: HistorySpec) -> Column:
    return F.coalesce(F.col(spec.tombstone), F.lit(False))


def snapshot(history: DataFrame, spec: HistorySpec, as_of: datetime | None = None) -> DataFrame:
    """Live rows (key and image columns) as of ``as_of``, or the current state when None."""
    latest = latest_changes(history, spec, as_of)
    return latest.where(~is_tombstone(spec)).select(*spec.key, *spec.image)


def keys_live_at(history: DataFrame, spec: HistorySpec, instants: list[datetime]) -> DataFrame:
    """For each instant, the number of keys live and tombstoned.

    Each change is assigned to the first instant at or after its commit; per (key, instant bucket)
    only the last change is kept (partial aggregation), and the state is carried forward across
    buckets with a window over at most ``len(instants)`` rows per key, so a hot key never
    concentrates its full history in one task. Columns: ``as_of``, ``live_keys``,
    ``tombstoned_keys``.
    """
    spark = history.sparkSession
    marks = sorted(instants)
    bounds = F.array(*[F.lit(m) for m in marks])
    # index of the first instant >= commit_ts (0-based); changes after the last instant are dropped
    bucket = F.aggregate(bounds, F.lit(0), lambda acc, b: acc + F.when(F.col(spec.commit_ts) > b, 1)
                         .otherwise(0))
    per_bucket = (
        history.where(F.col(spec.commit_ts) <= F.lit(marks[-1]))
        .withColumn("_bucket", bucket)
        .groupBy(*spec.key, "_bucket")
        .agg(F.max_by(is_tombstone(spec), spec.order).alias("_dead"))
    )
    w = Window.partitionBy(*spec.key).orderBy("_bucket")
    spans = per_bucket.withColumn(
        "_until", F.coalesce(F.lead("_bucket").over(w), F.lit(len(marks))))
    # a key's state from bucket b holds for instants b .. until-1
    expanded = spans.select(
        "_dead", F.explode(F.sequence(F.col("_bucket"), F.col("_until") - 1)).alias("_i"))
    counts = expanded.groupBy("_i").agg(
        F.count_if(~F.col("_dead")).alias("live_keys"),
        F.count_if(F.col("_dead")).alias("tombstoned_keys"))
    all_marks = spark.createDataFrame([(i, m) for i, m in enumerate(marks)], "_i int, as_of timestamp")
    return (all_marks.join(counts, "_i", "left")
            .select("as_of",
                    F.coalesce("live_keys", F.lit(0)).cast("bigint").alias("live_keys"),
                    F.coalesce("tombstoned_keys", F.lit(0)).cast("bigint").alias("tombstoned_keys")))


def _neighbour(changes: DataFrame, spec: HistorySpec, value: Column, name: str, step: int,
               span_seconds: int) -> DataFrame:
    """Add ``name``: ``value`` in the key's change before (``step`` -1) or after (1) each one.

    A key's changes are dealt by spans of time, so a hot key spreads over many tasks. Only one
    value of each span is carried into the next.
    """
    span = F.floor(F.unix_seconds(F.col(spec.commit_ts)) / span_seconds)
    rows = changes.withColumn("_span", span).withColumn("_value", F.struct(value.alias("v")))
    nearest = F.max_by if step < 0 else F.min_by
    near = F.lag if step < 0 else F.lead
    edges = (rows.groupBy(*spec.key, "_span")
             .agg(nearest("_value", F.col(spec.commit_ts)).alias("_edge"))
             .withColumn("_edge", near("_edge").over(Window.partitionBy(*spec.key).orderBy("_span"))))
    within = Window.partitionBy(*spec.key, "_span").orderBy(spec.commit_ts)
    return (rows.withColumn("_value", near("_value").over(within))
            .join(edges, [*spec.key, "_span"])
            .withColumn(name, F.coalesce("_value", "_edge")["v"])
            .withColumn(f"{name}_is", F.coalesce("_value", "_edge").isNotNull())
            .drop("_span", "_value", "_edge"))


def periods(history: DataFrame, spec: HistorySpec, span_seconds: int = 30 * 86_400) -> DataFrame:
    """The history as periods in which a key's row did not change: key, ``valid_from``,
    ``valid_to`` (NULL if it still holds) and image.

    Of changes with one commit time the last counts. A change without effect starts no period.
    """
    state = F.struct(is_tombstone(spec).alias("dead"), *spec.image)
    changes = history.groupBy(*spec.key, spec.commit_ts).agg(
        F.max_by(state, F.col(spec.seq)).alias("_state"))
    before = _neighbour(changes, spec, F.col("_state"), "_before", -1, span_seconds)
    turns = before.where(~(F.col("_before_is") & F.col("_state").eqNullSafe(F.col("_before")))).select(
        *spec.key, spec.commit_ts, "_state")
    ended = _neighbour(turns, spec, F.col(spec.commit_ts), "_next", 1, span_seconds)
    return ended.where(~F.col("_state.dead")).select(
        *spec.key, F.col(spec.commit_ts).alias("valid_from"), F.col("_next").alias("valid_to"),
        *[F.col(f"_state.{c}").alias(c) for c in spec.image])


def state_in(timeline: DataFrame, at: datetime) -> DataFrame:
    """The rows that were valid at a time, from a table of :func:`periods`."""
    until = F.col("valid_to")
    return (timeline.where((F.col("valid_from") <= F.lit(at)) & (until.isNull() | (until > F.lit(at))))
            .drop("valid_from", "valid_to"))
