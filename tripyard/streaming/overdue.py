"""Alerts for uploads of which one part, the data or its notification, does not follow the other in time.

The state is one row per upload with the earliest time of each part, and the latest time seen
in any row serves as the clock. Both only merge by minimum and maximum, so repeated and
reordered deliveries give the same state. An alert goes to a log once, with the batch that first
found the upload overdue; that batch is kept in the state, so a restart raises none again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.notifications import CREATED
from tripyard.sources.raw_csv import is_raw_csv_key
from tripyard.streaming.publish import append_batch, read_before, write_version

STATE = "source_file string, upload_id long, landed_at timestamp, notified_at timestamp, seen_at timestamp, alert_batch long"
ALERT_COLUMNS = ["source_file", "upload_id", "landed_at", "notified_at", "late_part"]


def arrivals(trips: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of the three tables, streamed or not, as signs that a part of an upload arrived."""
    never = F.lit(None).cast("timestamp")

    def signs(rows: DataFrame, key: str, landed: Column, notified: Column, seen: str) -> DataFrame:
        return rows.select(
            F.col(key).alias("source_file"), "upload_id", landed.alias("landed_at"), notified.alias("notified_at"), F.col(seen).alias("seen_at")
        )

    notified = F.when(F.col("detail_type") == CREATED, F.col("received_at"))
    found = signs(trips, "source_file", F.col("ingested_at"), never, "ingested_at")
    found = found.union(signs(lines, "object_key", F.col("uploaded_at"), never, "uploaded_at"))
    return found.union(signs(events, "object_key", never, notified, "received_at"))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_file", "upload_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.min("notified_at").alias("notified_at"),
        F.max("seen_at").alias("seen_at"),
        F.min("alert_batch").alias("alert_batch"),
    )


def with_late_part(state: DataFrame, minutes: float) -> DataFrame:
    """Add late_part: 'data' or 'notification' for raw trip files of which that part is overdue, else null."""
    clock = state.agg(F.max(F.unix_micros("seen_at"))).first()[0]
    landed, notified = (F.coalesce(F.unix_micros(c), F.lit(clock)) for c in ("landed_at", "notified_at"))
    limit = int(minutes * 60_000_000)
    # A part that never came is as late as the clock tells; without either there is nothing to wait for.
    late = F.when(F.col("notified_at").isNotNull() & (landed - notified > limit), "data")
    late = late.when(F.col("landed_at").isNotNull() & (notified - landed > limit), "notification")
    return state.withColumn("late_part", F.when(is_raw_csv_key("source_file"), late))


def stream_overdue_uploads(signs: DataFrame, out: str, checkpoint: str, minutes: float = 60, available_now: bool = True) -> StreamingQuery:
    """Keep the state of all uploads under `out`/state and log each alert once under `out`/alerts.

    `signs` is a stream of `arrivals`. An alert tells what was known when it was raised: a part
    that is delivered later may show that it had been in time.
    """

    def watch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("alert_batch", F.lit(None).cast("long"))
        before = read_before(batch.sparkSession, f"{out}/state", batch_id, STATE)
        state = _merged(rows if before is None else before.unionByName(_merged(rows))).persist()
        judged = with_late_part(state, minutes)
        new = F.col("late_part").isNotNull() & F.col("alert_batch").isNull()
        append_batch(judged.where(new).select(ALERT_COLUMNS), batch_id, f"{out}/alerts")
        raised = F.when(new, F.lit(batch_id)).otherwise(F.col("alert_batch"))
        write_version(judged.withColumn("alert_batch", raised).drop("late_part"), f"{out}/state", batch_id)
        state.unpersist()

    writer = signs.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overdue_uploads(state: DataFrame, minutes: float = 60) -> DataFrame:
    """The uploads that are overdue by all that is known now."""
    return with_late_part(state, minutes).where("late_part is not null").select(ALERT_COLUMNS)
