"""Streaming jobs that evaluate alerts against other events within an event-time window.

Rows can arrive arbitrarily late, so no watermark could safely evict their state. They are stored
in a table instead, and each micro-batch re-evaluates only the affected keys and days.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from vigia.functions.dates import DAY, HOUR, from_micros, micros, timestamp_literal
from vigia.functions.fraud import flagged
from vigia.operators.joins import lookup_join
from vigia.operators.ordered import OrderedGroups, RollingSum, as_of_join
from vigia.schemas import (
    BIGINT,
    STRING,
    TIMESTAMP,
    TRANSACTIONS,
    columns,
    select_fields,
)
from vigia.sources.scratch import materialize
from vigia.sources.stored import DailyEventLog, KeyedTable, epoch_day
from vigia.streaming.job import StreamJob

_ESCALATION_SCHEMA = select_fields(
    TRANSACTIONS, "id_transaccion", "fecha", "id_cliente", "num_cuenta", "monto"
)
_ALERT_KEY_COLUMNS = ("num_cuenta", "id_transaccion", "fecha")
_WATCHLIST_SCHEMA = columns(
    num_cuenta=STRING, listed_at=TIMESTAMP, last_trigger=TIMESTAMP, triggers=BIGINT
)


class UnnotifiedAlertEscalator(StreamJob):
    """Escalates alerts that are not followed by a customer notification within one hour.

    An alert is inserted on arrival and deleted if a notification sent within that hour arrives.
    """

    @property
    def escalations(self) -> KeyedTable:
        """The table of alerts with no on-time customer notification received so far."""
        return self._keyed("escalations", _ESCALATION_SCHEMA, "id_transaccion", "fecha")

    def overdue(self, now: datetime) -> DataFrame:
        """Return escalations whose one-hour deadline passed before `now`; the rest are pending."""
        return self.escalations.read().filter(
            micros("fecha") + HOUR < micros(timestamp_literal(now))
        )

    def start(
        self, transactions_df: DataFrame, notifications_df: DataFrame
    ) -> list[StreamingQuery]:
        """Process both streams in a single query, so that they share a checkpoint."""
        alerts_df = transactions_df.filter(flagged()).select(*_ESCALATION_SCHEMA.names)
        messages_df = notifications_df.select(
            "id_transaccion", col("fecha_envio").alias("fecha")
        )
        events_df = (
            alerts_df.withColumn("is_alert", lit(True))
            .unionByName(
                messages_df.withColumn("is_alert", lit(False)), allowMissingColumns=True
            )
            .dropna(subset=["id_transaccion", "fecha"])
        )
        return [self._run("escalations", events_df, self._store)]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = materialize(batch_df, "arrived")
        days = _collect_days_in_range(new_events_df, HOUR)
        history_df = _append_and_read_history(
            f"{self.path}/events", new_events_df, batch_id, "id_transaccion", days
        )
        # Only evaluate alerts whose entire one-hour window falls within the loaded days.
        alerts_df = history_df.filter(
            col("is_alert") & _epoch_day_with_offset(HOUR).isin(days)
        )
        joined_df = as_of_join(
            alerts_df,
            history_df.filter(~col("is_alert")),
            ["id_transaccion"],
            at=micros("fecha") + HOUR,
            event_at=micros("fecha"),
            value=col("fecha"),
            name="last_message",
        )
        is_notified = (col("last_message") >= col("fecha")).eqNullSafe(True)
        self.escalations.upsert(joined_df.filter(~is_notified), removing=alerts_df)


class RepeatFraudWatchlist(StreamJob):
    """Adds an account to the watchlist once it has `FEWEST_ALERTS` distinct alerts in 24 hours."""

    FEWEST_ALERTS = 3

    @property
    def watchlist(self) -> KeyedTable:
        """The table of listed accounts with their first and last trigger time and trigger count."""
        return self._keyed("watchlist", _WATCHLIST_SCHEMA, "num_cuenta")

    def start(self, transactions_df: DataFrame) -> list[StreamingQuery]:
        """Start the query that updates the watchlist after every micro-batch."""
        alerts_df = (
            transactions_df.filter(flagged()).select(*_ALERT_KEY_COLUMNS).dropna()
        )
        return [self._run("watchlist", alerts_df, self._store)]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def compute_updated_entries() -> DataFrame:
            new_alerts_df = materialize(batch_df, "arrived")
            days = _collect_days_in_range(new_alerts_df, DAY)
            history_df = _append_and_read_history(
                f"{self.path}/alerts", new_alerts_df, batch_id, "num_cuenta", days
            )
            new_triggers_df = materialize(
                _merge_watchlist_entries(self._new_triggers(history_df, batch_id)),
                "new-triggers",
            )
            existing_df = lookup_join(
                self.watchlist.read(), new_triggers_df, "num_cuenta", "left_semi"
            )
            return _merge_watchlist_entries(new_triggers_df.unionByName(existing_df))

        # Persist the totals before upserting them, so that a replayed batch is not double-counted.
        updates_table = self._appended("updates", _WATCHLIST_SCHEMA)
        self.watchlist.upsert(
            updates_table.append_once(compute_updated_entries, batch_id)
        )

    def _new_triggers(self, alerts_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a watchlist entry for each alert that first reaches the threshold in this batch.

        Alert counts never decrease, so earlier triggers never need to be retracted.
        """
        was_known = col("was_known")
        event_time = col("fecha")
        seen_in_earlier_batch = (F.min("batch") < batch_id).alias("was_known")
        return (
            OrderedGroups.of(alerts_df, "num_cuenta")
            .transform(
                lambda df: df.groupBy(*_ALERT_KEY_COLUMNS).agg(seen_in_earlier_batch)
            )
            .with_trailing(
                micros("fecha"),
                recent=RollingSum(lit(1), oldest=DAY),
                recent_before=RollingSum(was_known.cast("int"), oldest=DAY),
            )
            .rows()
            .filter(col("recent") >= self.FEWEST_ALERTS)
            .filter(~was_known | (col("recent_before") < self.FEWEST_ALERTS))
            .select("num_cuenta", event_time, event_time, lit(1))
            .toDF(*_WATCHLIST_SCHEMA.names)
        )


def _merge_watchlist_entries(partial_entries_df: DataFrame) -> DataFrame:
    return partial_entries_df.groupBy("num_cuenta").agg(
        F.min("listed_at").alias("listed_at"),
        F.max("last_trigger").alias("last_trigger"),
        F.sum("triggers").alias("triggers"),
    )


def _epoch_day_with_offset(delay: int) -> Column:
    return epoch_day(from_micros(micros("fecha") + delay))


def _collect_days_in_range(df: DataFrame, window_micros: int) -> list[int]:
    """Collect the epoch days within `window_micros` of any row. The window must be at most a day."""
    days = explode(
        array(*map(_epoch_day_with_offset, (-window_micros, 0, window_micros)))
    )
    return [day for (day,) in df.select(days).distinct().collect()]


def _append_and_read_history(
    path: str, batch_df: DataFrame, batch_id: int, join_key: str, days: list[int]
) -> DataFrame:
    """Append a batch to the event log and return its keys' events on `days`, including new ones."""
    event_log = DailyEventLog(batch_df.sparkSession, path, batch_df.schema)
    event_log.append(batch_df, batch_id)
    history_df = lookup_join(
        event_log.read(days),
        batch_df.select(join_key).distinct(),
        join_key,
        "left_semi",
    )
    return materialize(history_df, "nearby-events")
