"""Running streaming queries to a stopping point.

A production job runs with a processing-time trigger until stopped.  Jobs
here can also be driven to completion (``availableNow``: process what is in
the source, in as many micro-batches as the source's limits give, then stop)
or in *stints*: stopped after some batches - possibly in the middle of a
write - and restarted from the same checkpoint until the source is drained.
Sinks are idempotent per batch id, so the result does not depend on where
the stops fall.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidepool.session import parallelism

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start queries inside this block with ``n`` shuffle (and state)
    partitions.

    A streaming query copies the session's settings when it starts, and a
    stateful query keeps its partition count in its checkpoint for good, so
    the count is chosen for the first start and the session's own value is
    restored right after.
    """
    if not n:
        yield
        return
    old = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, old)


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core of the cluster."""
    return max(1, parallelism(spark))


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments, e.g.
    ``{"processingTime": "1 second"}`` or ``{"availableNow": True}``."""
    return writer.trigger(**trigger) if trigger else writer


def start_live(writer: DataStreamWriter, trigger: dict) -> StreamingQuery:
    """Start a long-running query with the given trigger (e.g.
    ``{"processingTime": "2 seconds"}`` or ``{"continuous": "1 second"}``)."""
    return with_trigger(writer, trigger).start()


def run_until_drained(writer: DataStreamWriter, timeout_s: float | None = None,
                      spark: SparkSession | None = None,
                      partitions: int | None = None) -> StreamingQuery:
    """Start with an ``availableNow`` trigger and wait for it to finish.
    With ``spark`` and ``partitions``, a new query starts with that many
    shuffle / state partitions."""
    if partitions and spark is None:
        raise ValueError("partitions needs the session")
    with state_partitions(spark, partitions):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("streaming query did not drain in time")
    if query.exception() is not None:
        raise query.exception()
    return query


def run_in_stints(make_writer: Callable[[], DataStreamWriter], stop_after: list[int],
                  poll_s: float = 0.05, timeout_s: float | None = 600.0,
                  spark: SparkSession | None = None, partitions: int | None = None) -> int:
    """Run a query repeatedly from one checkpoint.

    Stint ``i`` is stopped once it has completed ``stop_after[i]`` batches
    (it may be mid-way through the next one); a final stint drains the
    source.  Returns the number of stints run.  Without ``timeout_s`` they may
    take as long as the data needs.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    for n in stop_after:
        with state_partitions(spark, partitions):
            query = make_writer().trigger(availableNow=True).start()
        while query.isActive and len(query.recentProgress) < n:
            if deadline is not None and time.monotonic() > deadline:
                query.stop()
                raise TimeoutError("stint did not reach its batch count")
            time.sleep(poll_s)
        query.stop()
        if query.exception() is not None:
            raise query.exception()
    left = None if deadline is None else max(1.0, deadline - time.monotonic())
    run_until_drained(make_writer(), left, spark, partitions)
    return len(stop_after) + 1
