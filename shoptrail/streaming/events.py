"""Streaming jobs over the raw event log."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    unix_seconds,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import schemas
from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.times import DAY_SECONDS, seconds_between, time_bucket
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.prepare import events_to_actions
from shoptrail.operators.profiles import (
    sales_aggregates,
    assign_user_tiers,
    aggregate_user_totals,
)
from shoptrail.operators.shaping import drop_null_timestamps
from shoptrail.sources.stores import KeyedTable
from shoptrail.streaming.base import StreamJob, upsert_changes


def _deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row of a stream for each key, no matter how late duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a hot key would
    go to one task. To limit that skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {"place": np.arange(len(batch)), **{key: batch[key] for key in keys}}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def _event_digest() -> Column:
    """Return the SHA-256 digest of a typed event, independent of session configuration."""
    event = struct(*schemas.EVENTS.names).withField(
        "event_time", unix_seconds("event_time")
    )
    return unhex(sha2(to_json(event), 256)).alias("digest")


class PreparedActions(StreamJob):
    """Appends each incoming event to the action log, which is partitioned by date.

    Each task sorts its whole output, so a batch is first rebalanced to Spark's advisory partition
    size. Spark cannot split one map task's output for a single key, so each date is salted into
    ``PARTS`` buckets.
    """

    PARTS = 8

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        salt = pmod(xxhash64("user_id", "action_time", "page_id"), lit(self.PARTS))
        actions_df = events_to_actions(raw_df).withColumn("_part", salt)
        rebalanced_df = actions_df.hint("rebalance", "date", "_part").drop("_part")
        return {
            "actions": self._append_to("actions", rebalanced_df).partitionBy("date")
        }

    def result(self) -> DataFrame:
        return self._appended("actions", schemas.ACTIONS)


class DistinctEvents(StreamJob):
    """Appends each typed event once, no matter how late its duplicates arrive.

    Rows without a valid timestamp are quarantined. The state store holds a 32-byte digest per
    event rather than the full event.
    """

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        typed_df = clean_events(
            raw_df.withColumn("as_sent", struct(*schemas.RAW_EVENTS.names))
        )
        hashed_df = drop_null_timestamps(typed_df, "event_time").select(
            *schemas.EVENTS.names, _event_digest()
        )
        deduplicated_df = _deduplicate_stream(hashed_df, ["digest"]).drop("digest")
        quarantine_df = typed_df.filter(~has("event_time")).select("as_sent.*")
        return {
            "events": self._append_to("events", deduplicated_df),
            "quarantine": self._append_to("quarantine", quarantine_df),
        }

    def result(self) -> DataFrame:
        return self._appended("events", schemas.EVENTS)

    def quarantine(self) -> DataFrame:
        """Return the raw rows that have no valid timestamp."""
        return self._appended("quarantine", schemas.RAW_EVENTS)


class UserTiers(StreamJob):
    """Maintains each user's running totals and value tier."""

    SCHEMA = schemas.schema(
        schemas.USER_TOTALS, total_spend=schemas.DOUBLE, user_level=schemas.TEXT
    )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        tiers_df = assign_user_tiers(aggregate_user_totals(clean_events(raw_df)))
        return {"tiers": upsert_changes(tiers_df, self._tiers())}

    def result(self) -> DataFrame:
        return self._tiers().read()

    def _tiers(self) -> KeyedTable:
        return self._keyed_table("tiers", self.SCHEMA, "user_id")


class CategoryWindows(StreamJob):
    """Aggregates views, carts, purchases and revenue by category over one-hour sliding windows."""

    LENGTH = "1 hour"
    SLIDE = "15 minutes"
    SCHEMA = schemas.schema(
        window_start=schemas.TIMESTAMP,
        window_end=schemas.TIMESTAMP,
        category=schemas.TEXT,
        views=schemas.LONG,
        carts=schemas.LONG,
        purchases=schemas.LONG,
        revenue=schemas.DOUBLE,
    )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        windows_df = (
            drop_null_timestamps(
                clean_events(raw_df).filter(is_event("view", "cart", "purchase")),
                "event_time",
            )
            .groupBy(window("event_time", self.LENGTH, self.SLIDE), "category")
            .agg(*sales_aggregates())
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        return {"windows": upsert_changes(windows_df, self._windows())}

    def result(self) -> DataFrame:
        return self._windows().read()

    def _windows(self) -> KeyedTable:
        return self._keyed_table("windows", self.SCHEMA, "window_start", "category")


class CartPurchases(StreamJob):
    """Joins each purchase to the user's cart events for that product in the preceding 24 hours.

    Either side may arrive first. Each cart event is exploded into its own day bucket and the next,
    so a purchase is compared with two days of cart events rather than the user's full history.
    """

    PATIENCE = DAY_SECONDS
    SCHEMA = schemas.schema(
        user_id=schemas.LONG,
        product_id=schemas.LONG,
        cart_time=schemas.TIMESTAMP,
        purchase_time=schemas.TIMESTAMP,
        wait_seconds=schemas.LONG,
    )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        events_df = drop_null_timestamps(
            clean_events(raw_df).filter(has("user_id", "product_id")), "event_time"
        )

        def get_distinct_events(event_type: str) -> DataFrame:
            time_col = f"{event_type}_time"
            filtered_df = events_df.filter(is_event(event_type)).withColumnRenamed(
                "event_time", time_col
            )
            keys = ["user_id", "product_id", time_col]
            deduplicated_df = _deduplicate_stream(filtered_df.select(*keys), keys)
            return deduplicated_df.withColumn(
                "day", time_bucket(time_col, self.PATIENCE)
            )

        carts_df = get_distinct_events("cart").withColumn(
            "day", explode(array("day", col("day") + 1))
        )
        matches_df = (
            carts_df.join(
                get_distinct_events("purchase"), ["user_id", "product_id", "day"]
            )
            .withColumn("wait_seconds", seconds_between("cart_time", "purchase_time"))
            .filter(col("wait_seconds").between(0, self.PATIENCE))
        )
        return {
            "matches": self._append_to("matches", matches_df.select(*self.SCHEMA.names))
        }

    def result(self) -> DataFrame:
        return self._appended("matches", self.SCHEMA)
