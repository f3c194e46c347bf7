"""Streams that report what did not happen: events missing from one feed, and pods that fell silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lakekit.plans.landing import decode_lines
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.tables import stream_table
from lakekit.streaming.jobs import decode_records
from lakekit.streaming.sinks import run_to_files

#: Records of equal time may lie in two files, so the watermark stays this far behind the newest one.
TIES = "1 millisecond"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_gaps_stream(spark: SparkSession, tables_dir: str, root: str | None = None, days: int = 2,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Events that reach only one of the landing feed and the message topic within ``days`` of each other.

    Both feeds are joined as streams by event and arrival time.  Spark keeps arrivals for that span on
    both sides and hands on those without a match once both feeds have moved past it; only these are
    written.  Returns a row per event and feed with the number of such arrivals and the first one.
    """
    ensure_utc(spark)
    root = (root or new_run_dir(spark, "feed-gaps")).rstrip("/")
    lines = decode_lines(stream_table(spark, tables_dir, "ingest_lines", files_per_trigger)).where(F.col("status") == "ok")
    records = decode_records(stream_table(spark, tables_dir, "topic_records", files_per_trigger)).where(F.col("status") == "ok")
    landing = lines.select("event_id", F.col("received_at").alias("landed_at")).withWatermark("landed_at", TIES)
    topic = records.select(F.col("event_id").alias("topic_event_id"), F.col("timestamp").alias("appended_at")).withWatermark("appended_at", TIES)
    span = f"INTERVAL {int(days)} DAYS"
    matches = F.expr(f"event_id = topic_event_id AND appended_at BETWEEN landed_at - {span} AND landed_at + {span}")
    alone = landing.join(topic, matches, "full_outer").where("event_id IS NULL OR topic_event_id IS NULL").select(
        F.coalesce("event_id", "topic_event_id").alias("event_id"),
        F.when(F.col("topic_event_id").isNull(), "landing").otherwise("topic").alias("found_in"),
        F.coalesce("landed_at", "appended_at").alias("arrived_at"))
    run_to_files(alone, f"{root}/table", f"{root}/checkpoint")
    found = spark.read.schema(alone.schema).parquet(f"{root}/table")
    return found.groupBy("event_id", "found_in").agg(F.count(F.lit(1)).alias("arrivals"), F.min("arrived_at").alias("first_arrival"))


class SilenceWatch(StatefulProcessor):
    """Keeps the time of a pod's last sample, and a timer that raises the alarm if no other follows in time.

    Emits last_seen and resumed_at: both for a silence that ended, last_seen when the timer fires, and
    resumed_at when a pod without state, new or silent, is seen.
    """

    def __init__(self, silence: pd.Timedelta):
        self.silence = silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at timestamp")

    def _rows(self, key, found: list[tuple]) -> Iterator[pd.DataFrame]:
        if found:
            seen, resumed = zip(*found, strict=True)
            yield pd.DataFrame({"namespace": key[0], "pod": key[1], "last_seen": pd.Series(seen, dtype="datetime64[us]"),
                                "resumed_at": pd.Series(resumed, dtype="datetime64[us]")})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last = pd.Timestamp(self.last.get()[0]) if self.last.exists() else None
        found = []
        for first, end in sorted(spell for part in rows for spell in zip(part["first"], part["last"], strict=True)):
            if last is None or first - last > self.silence:
                found.append((last, first))
            last = end if last is None else max(last, end)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.last.update((last.to_pydatetime(),))
        self.handle.registerTimer(int((last + self.silence).value // 1_000_000))
        yield from self._rows(key, found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = pd.Timestamp(self.last.get()[0])
        self.last.clear()
        yield from self._rows(key, [(last, None)])

    def close(self) -> None:
        pass


def _spells(silence: pd.Timedelta):
    """Joins samples of a pod that follow each other in time, so that a busy pod sends few rows to its state."""

    def join(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part = part.sort_values(["namespace", "pod", "received_at"])
            series = part.groupby(["namespace", "pod"], sort=False)["received_at"]
            part["spell"] = (series.diff() > silence).cumsum()
            yield part.groupby(["namespace", "pod", "spell"], sort=False)["received_at"].agg(first="min", last="max").reset_index().drop(columns="spell")

    return join


def silent_metric_alarms(spark: SparkSession, tables_dir: str, root: str | None = None, silence_minutes: float = 10,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Pods whose metric samples stopped arriving: last_seen, alarm_at and, if they came back, resumed_at.

    The alarm needs no further sample of the pod, only that others move the clock on.  Times are told
    apart by milliseconds.  A restart with the same ``root`` repeats no alarm.
    """
    ensure_utc(spark)
    root = (root or new_run_dir(spark, "silent-pods")).rstrip("/")
    silence = pd.Timedelta(minutes=silence_minutes)
    samples = stream_table(spark, tables_dir, "metric_samples", files_per_trigger).select("namespace", "pod", "received_at")
    spells = samples.mapInPandas(_spells(silence), "namespace string, pod string, first timestamp, last timestamp").withWatermark("last", TIES)
    schema = "namespace string, pod string, last_seen timestamp, resumed_at timestamp"
    watched = spells.groupBy("namespace", "pod").transformWithStateInPandas(SilenceWatch(silence), schema, "Append", "EventTime")
    provider = spark.conf.get(STATE_PROVIDER)
    try:
        spark.conf.set(STATE_PROVIDER, ROCKSDB)  # the only one that keeps timers
        run_to_files(watched, f"{root}/table", f"{root}/checkpoint")
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
    order = Window.partitionBy("namespace", "pod").orderBy(F.coalesce("last_seen", "resumed_at"))  # a row for each silence
    back = F.coalesce("resumed_at", F.lead("resumed_at").over(order))
    alarms = spark.read.schema(schema).parquet(f"{root}/table").withColumn("resumed_at", back).where("last_seen IS NOT NULL")
    alarm_at = F.timestamp_micros(F.unix_micros("last_seen") + int(silence.value // 1000))
    return alarms.select("namespace", "pod", "last_seen", alarm_at.alias("alarm_at"), "resumed_at")
