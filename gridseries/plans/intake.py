"""Track which input rows a table has ingested, so that no row is ingested twice.

A batch's rows are recorded in a ledger before the batch is written, and count as ingested once it
is committed to the table. A job can therefore receive any mix of old and new input, such as a
landing folder that has grown since an interrupted run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from gridseries.operators.skew import broadcast_if_small
from gridseries.plans.runs import batch_name_from_content, parse_batch_size
from gridseries.session import cached, materialize
from gridseries.sources.tables import BY_ARRIVAL_MONTH, AppendTable, SnapshotTable

# The row ID column and arrival timestamp column for each input type.
_COLUMNS_BY_INPUT = {
    "feed": ("page_id", "polled_at"),
    "readings": ("seq", "received_at"),
    "posts": ("post_id", "received_at"),
}


@dataclass(frozen=True)
class IngestionLedger:
    """A target table and the ledger (`record`) of the input rows in each of its batches."""

    table: AppendTable | SnapshotTable
    record: AppendTable

    def new_batches(
        self, input_type: str, incoming: DataFrame
    ) -> Iterator[tuple[DataFrame, str]]:
        """Record and yield the rows not yet ingested, with the batch name to write them under.

        Rows from an interrupted run are yielded first, as a separate batch. They get the same
        batch name as before, so tables that were already written recognise the retry.
        """
        input_id, arrived_at = map(col, _COLUMNS_BY_INPUT[input_type])
        entry_columns = input_id, arrived_at, xxhash64(*incoming.columns)
        for rows in self._untaken(incoming, input_type):
            with cached(
                rows.select(*entry_columns).toDF("input_id", "arrived_at", "digest")
            ) as entries:
                batch = batch_name_from_content(input_type, entries, col("digest"))
                if not parse_batch_size(batch):
                    continue
                self.record.append(entries, batch)
            yield rows, batch

    def taken(self) -> DataFrame:
        """Return the ledger entries of all batches committed to the table."""
        return self.record.read().filter(~col("batch").isin(self._unfinished()))

    def _unfinished(self) -> set[str]:
        return set(self.record.batches()) - set(self.table.batches())

    def _untaken(self, incoming: DataFrame, input_type: str) -> list[DataFrame]:
        if not self.record.batches():
            return [incoming]
        arrived_at = col(_COLUMNS_BY_INPUT[input_type][1])
        arrival_range = incoming.agg(
            unix_micros(F.min(arrived_at)), unix_micros(F.max(arrived_at))
        )
        bounds = [
            timestamp_micros(lit(micros or 0)) for micros in arrival_range.first()
        ]
        entries = self.record.read().filter(
            col(BY_ARRIVAL_MONTH.name).between(*map(BY_ARRIVAL_MONTH.derive, bounds))
            & col("arrived_at").between(*bounds)
        )
        if entries.isEmpty():
            return [incoming]
        is_uncommitted = bool_and(col("batch").isin(self._unfinished())).alias(
            "stopped"
        )
        recorded = broadcast_if_small(
            entries.groupBy("arrived_at", "digest").agg(is_uncommitted)
        )
        join_condition = [
            arrived_at == col("arrived_at"),
            xxhash64(*incoming.columns) == col("digest"),
        ]
        joined = incoming.join(recorded, join_condition, "left")
        pending = materialize(joined.filter(coalesce("stopped", lit(True))))
        batch_dfs = pending.filter("stopped"), pending.filter(col("stopped").isNull())
        return [batch_df.select(*incoming.columns) for batch_df in batch_dfs]
