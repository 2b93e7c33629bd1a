"""Typed job inputs: passed in directly, derived from raw events, or read from stored tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.concurrency import run_concurrently
from shoptrail.operators.combining import find_new_rows
from shoptrail.operators.prepare import (
    dated_events_to_actions,
    dated_events,
    derive_users,
    events_to_actions,
    is_action,
    with_day,
)
from shoptrail.operators.pruning import build_date_predicate
from shoptrail.operators.quality import stage_counts
from shoptrail.operators.sampling import sample_events
from shoptrail.sources.stores import AppendTable, Version
from shoptrail.workspace import materialize

log = logging.getLogger(__name__)

# Scanning a log up to this many times is cheaper than materializing a typed copy.
MAX_DIRECT_SCANS = 2
_DERIVED = "events"
_PURCHASE_COLUMNS = ("user_id", "event_type", "price", "category")
_UNREAD_COLUMNS = ("category_id", "category_code", "brand", "city_id")


@dataclass(frozen=True)
class Inputs:
    """Typed actions, users and events. Only the inputs that a job reads are required.

    ``derived`` means that actions and users are derived from the events. ``stored`` means that the
    inputs are backed by typed tables, so scans need no text parsing. ``baskets`` holds the events'
    purchase baskets, if they have been materialized.
    """

    actions: DataFrame | None = None
    users: DataFrame | None = None
    events: DataFrame | None = None
    derived: bool = False
    stored: bool = False
    baskets: DataFrame | None = None

    def for_scans(
        self, scan_counts: Mapping[str, int], max_direct_scans: int = MAX_DIRECT_SCANS
    ) -> "Inputs":
        """Return the inputs, materializing any log scanned more than ``max_direct_scans`` times.

        Each copy is written to the shared directory with only the columns that jobs read.
        """
        if self.stored:
            return self
        if self.derived:
            if sum(scan_counts.values()) <= max_direct_scans:
                return self
            events = self.events.withColumn("valid", is_action())
            events = materialize(events.drop("time_text", *_UNREAD_COLUMNS), "events")
            actions = dated_events_to_actions(events.filter("valid").drop("valid"))
            return Inputs(
                actions, derive_users(events), events, derived=True, stored=True
            )
        projections = {}
        if (
            self.actions is not None
            and scan_counts.get("actions", 0) > max_direct_scans
        ):
            projections["actions"] = self.actions.drop(*_UNREAD_COLUMNS)
        if self.events is not None and scan_counts.get("events", 0) > max_direct_scans:
            projections["events"] = self.events.select(*_PURCHASE_COLUMNS)
        return replace(
            self, **{name: materialize(df, name) for name, df in projections.items()}
        )


def prepare_job(
    raw_events: DataFrame, fraction: float = 1.0, key: Column | str | None = None
) -> Inputs:
    """Derive actions and users from optionally sampled raw events (raw mode)."""
    sampled = sample_events(raw_events, fraction, key=key)
    return Inputs(
        events_to_actions(sampled),
        derive_users(sampled),
        dated_events(sampled),
        derived=True,
    )


def _append_new_rows(
    table: AppendTable, rows: DataFrame, date: str | None = None
) -> None:
    """Append all rows on the initial load, and only distinct new rows on later loads."""
    if table.newest():
        rows = materialize(rows.select(*table.schema.names), "delivery")
        existing = table.read()
        rows = find_new_rows(
            rows,
            existing.filter(build_date_predicate(rows, date)) if date else existing,
        )
    table.append(rows)


class StoredLog:
    """Typed ``events``, ``actions`` and ``users`` tables under one directory.

    Jobs that read these tables skip text parsing and prune partitions outside their tasks' dates.

    The first batch is stored as is, including duplicates. Later batches append only distinct rows
    that are not already stored, so an interrupted or redelivered batch is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.events = AppendTable(
            spark, f"{path}/events", schemas.STORED_EVENTS, ["day"]
        )
        self.actions = AppendTable(spark, f"{path}/actions", schemas.ACTIONS, ["date"])
        self.users = AppendTable(spark, f"{path}/users", schemas.USERS)
        self._spark = spark

    def add(self, inputs: Inputs, count: bool = True) -> dict[str, int]:
        """Ingest a batch and return the total counts of stored raw events, valid actions and users.

        Counting opens every file in the log. Pass ``count=False`` to skip it and return no counts.
        """
        if inputs.derived and self._derives():
            return self.add_events(inputs.events, count)
        append_args = [
            (self.actions, inputs.actions, "date"),
            (self.users, inputs.users),
        ]
        if inputs.events is not None:
            append_args.append(
                (self.events, with_day(inputs.events).to(self.events.schema), "day")
            )
        run_concurrently(
            self._spark, *(partial(_append_new_rows, *args) for args in append_args)
        )
        return self._counts() if count else {}

    def add_events(self, events: DataFrame, count: bool = True) -> dict[str, int]:
        """:meth:`add` dated events, deriving actions and users unless those were loaded separately."""
        _append_new_rows(self.events, with_day(events), "day")
        for version in self.events.versions() if self._derives() else ():
            self._derive(version)
        return self._counts() if count else {}

    def add_actions_of(
        self,
        raw_events: DataFrame,
        fraction: float = 1.0,
        key: Column | str | None = None,
    ) -> dict[str, int]:
        """:meth:`add` only the actions and users derived from optionally sampled raw events.

        This is enough for the session, category, conversion and sampling jobs. Spend metrics and
        association rules also need the events. The ``raw`` count covers only this batch's events
        and is collected with an ``Observation``.
        """
        sampled = sample_events(raw_events, fraction, key=key)
        observation = Observation()
        observed = sampled.observe(observation, F.count("*").alias("raw"))
        counts = self.add(Inputs(events_to_actions(observed), derive_users(sampled)))
        # Spark optimizes away a plan that turns out to be empty, along with its observation.
        return counts | (
            observation.get if counts["valid"] else {"raw": sampled.count()}
        )

    def inputs(self) -> Inputs:
        """Return the current table contents as job inputs."""
        events = self.events.read() if self.events.newest() else None
        return Inputs(self.actions.read(), self.users.read(), events, stored=True)

    def _derives(self) -> bool:
        """Return whether the log is new or its first actions version was derived from events."""
        return all(
            version.label.startswith(_DERIVED)
            for version in self.actions.versions()[:1]
        )

    def _derive(self, version: Version) -> None:
        label = f"{_DERIVED}{version.number}"
        if self.actions.labelled(label) and self.users.labelled(label):
            return
        events = self.events.rows_of(version)
        new_users = derive_users(events).join(self.users.read(), "user_id", "left_anti")
        run_concurrently(
            self._spark,
            partial(
                self.actions.append,
                dated_events_to_actions(events.filter(is_action())),
                label,
            ),
            partial(self.users.append, new_users, label),
        )

    def _counts(self) -> dict[str, int]:
        tables = {"raw": self.events, "valid": self.actions, "users": self.users}
        counts = dict(
            stage_counts({name: t.read() for name, t in tables.items()}).collect()
        )
        log.info("rows by stage: %s", counts)
        return counts
