"""Write changed counters to an external key-value store through the caller's client.

For stores without a Spark connector (a Redis-like cache, say), each task
opens one client and writes its share of a micro-batch's changed keys in
one call.  Values are absolute totals, so writing a batch again after a
retry or a replay leaves the store as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame, Row


class KeyValueClient(Protocol):
    """What the sink needs from a client: a bulk set, and close."""

    def set_many(self, items: dict[str, int]) -> None: ...

    def close(self) -> None: ...


class ClientSink:
    """A ``foreachBatch`` target that upserts (key, value) rows through a client.

    ``client_factory`` runs on the executors, once per task, so it must be
    picklable (a module-level function or a class).  Connection and write
    errors fail the task, and Spark retries it.
    """

    def __init__(self, client_factory: Callable[[], KeyValueClient], chunk: int = 1000):
        self.client_factory = client_factory
        self.chunk = chunk

    def _write_partition(self, rows: Iterable[Row]) -> Iterator[None]:
        client = self.client_factory()
        try:
            items: dict[str, int] = {}
            for row in rows:
                items[row["key"]] = int(row["value"])
                if len(items) >= self.chunk:
                    client.set_many(items)
                    items = {}
            if items:
                client.set_many(items)
        finally:
            client.close()
        return iter(())

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        changed.select("key", "value").foreachPartition(self._write_partition)
