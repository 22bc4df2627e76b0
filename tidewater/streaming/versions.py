"""Keyed state in a stream: let only those changes through that replace the newest version of their key.

The state holds one position per key, not the row.  Replayed and late changes
end here, so a sink behind it rewrites nothing for them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.merge import ORDER

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Newest(StatefulProcessor):
    """Passes on a key's greatest row of a batch if it is greater than all rows of earlier batches."""

    def __init__(self, order: Sequence[str]):
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("position", ", ".join(f"p{i} long" for i in range(len(self.order))))

    def _position(self, row: Row) -> tuple:
        # A missing position is older than any other.
        return tuple(-2**63 if row[c] is None else row[c] for c in self.order)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest = max(rows, key=self._position)
        position = self._position(newest)
        if not self.seen.exists() or position > tuple(self.seen.get()):
            self.seen.update(position)
            yield newest

    def close(self) -> None:
        pass


def newer_versions(changes: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """The rows of a stream that are newer, by the numbers in ``order``, than every earlier row with their ``keys``.

    At most one row per key and batch.  A key's rows pass through one at a time,
    so a hot key needs no more memory than others.  Rows with a null key share one.
    """
    return (changes.groupBy(*[F.col(k) for k in keys])
            .transformWithState(_Newest(tuple(order)), changes.schema, "Update", "None"))


def start_with_state(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps keyed state; other queries of the session keep their own kind of state store."""
    conf = writer._spark.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.outputMode("update").start()
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)
