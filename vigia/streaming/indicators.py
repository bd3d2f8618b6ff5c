"""Streaming fraud indicators aggregated by event time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from vigia.functions.dates import DAY, HOUR, from_micros, micros, year_month
from vigia.functions.fraud import fraud_metric_aggs, if_flagged, fraud_metrics_with_rate
from vigia.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, TRANSACTIONS, columns
from vigia.sources.stored import BatchTable, KeyedTable
from vigia.streaming.job import StreamJob

# Watermarks require timezone-aware timestamps and start at the Unix epoch, dropping older rows.
# Wall-clock times are therefore read as UTC and shifted forward by the days from year 1 to 1970.
_EVENT_TIME_SHIFT = date(1970, 1, 1).toordinal() * DAY


class MonthlyIndicators(StreamJob):
    """Maintains monthly fraud indicators, updating past months for arbitrarily late data."""

    @property
    def months(self) -> KeyedTable:
        """The indicator table, keyed by month."""
        schema = columns(
            anio_mes=STRING,
            total_transacciones=BIGINT,
            total_fraudes=BIGINT,
            tasa_fraude_pct=DOUBLE,
            monto_total=DOUBLE,
            monto_maximo=DOUBLE,
        )
        return self._keyed("months", schema, "anio_mes")

    def start(self, transactions: DataFrame) -> list[StreamingQuery]:
        """Upsert the months updated by each micro-batch. The state holds one row per month."""
        indicators_df = (
            transactions.groupBy(year_month("fecha").alias("anio_mes"))
            .agg(*fraud_metric_aggs(), F.max(if_flagged("monto")).alias("monto_maximo"))
            .select("anio_mes", *fraud_metrics_with_rate(), "monto_maximo")
        )
        return [
            self._run(
                "months", indicators_df, lambda df, _: self.months.upsert(df), "update"
            )
        ]


class ChannelMonitor(StreamJob):
    """Aggregates fraud metrics per channel over one-hour windows that slide every 15 minutes.

    Rows must arrive in posting-time order. Rows posted more than `LATE_HOURS` after their event
    time, or more than `EARLY_HOURS` before it, are quarantined. The watermark delay is the sum
    of both tolerances, so it never drops a valid row. Windows are upserted on every update, so
    fraud is visible immediately. Once the watermark passes a window, its stored row is final and
    its state is evicted.
    """

    LATE_HOURS = 72
    EARLY_HOURS = 1

    @property
    def windows(self) -> KeyedTable:
        """Metrics for windows with a flagged row: final if closed, partial if still open."""
        schema = columns(
            window_start=TIMESTAMP,
            canal=STRING,
            total_transacciones=BIGINT,
            total_fraudes=BIGINT,
            monto_total=DOUBLE,
        )
        return self._keyed("windows", schema, "window_start", "canal")

    @property
    def set_aside(self) -> BatchTable:
        """Quarantined rows: posted too late or too early, or with a null event or posting time."""
        return self._appended("set_aside", TRANSACTIONS)

    def start(self, transactions: DataFrame) -> list[StreamingQuery]:
        """Start the windowed aggregation and quarantine queries."""
        delay = micros("fecha_registro") - micros("fecha")
        is_on_time = delay.between(
            -self.EARLY_HOURS * HOUR, self.LATE_HOURS * HOUR
        ).eqNullSafe(True)
        window_start = from_micros(unix_micros("window.start") - _EVENT_TIME_SHIFT)
        windows_df = (
            transactions.filter(is_on_time)
            .withColumn(
                "event_time", timestamp_micros(micros("fecha") + _EVENT_TIME_SHIFT)
            )
            .withWatermark("event_time", f"{self.LATE_HOURS + self.EARLY_HOURS} hours")
            .groupBy(window("event_time", "1 hour", "15 minutes"), "canal")
            .agg(*fraud_metric_aggs())
            .filter(col("total_fraudes") > 0)
            .withColumn("window_start", window_start)
        )
        return [
            self._run(
                "windows", windows_df, lambda df, _: self.windows.upsert(df), "update"
            ),
            self._run(
                "set_aside", transactions.filter(~is_on_time), self.set_aside.append
            ),
        ]
