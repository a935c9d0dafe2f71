"""Shuffle integer columns as a few packed blocks (*cells*) per task instead of a row per entry."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from retail_marts.llm.arrays import (
    pack_columns,
    iter_runs,
    mix64,
    stable_argsort,
    unpack_columns,
)

CELL_SCHEMA = "bucket long, cell binary"
_CELL_ARROW_SCHEMA = pa.schema([("bucket", pa.int64()), ("cell", pa.binary())])

# Maximum number of cells that one task's entries are partitioned into.
FAN_OUT = 1024


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes entries to ``destinations`` buckets, each sized for roughly one task.

    With more destinations than ``fan_out``, a direct shuffle would shrink cells towards single
    entries. In that case intermediate relay stages merge cells from the same bucket and repartition
    them more finely. Two hops reach a million destinations, and three reach a billion.
    """

    destinations: int
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    def cells(
        self, destination_ids: np.ndarray, *columns: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Pack entries into cells, given a non-negative destination id for each entry."""
        bucket_ids = destination_ids
        if self.fan_out**hop < self.destinations:
            bucket_ids, columns = mix64(destination_ids) % self.fan_out**hop, (
                destination_ids,
                *columns,
            )
        if np.any(bucket_ids[1:] < bucket_ids[:-1]):
            order = stable_argsort(bucket_ids)
            bucket_ids, columns = bucket_ids[order], [
                column[order] for column in columns
            ]
        cells = [
            {
                "bucket": bucket_id,
                "cell": pack_columns(*[column[run] for column in columns]),
            }
            for bucket_id, run in iter_runs(bucket_ids)
        ]
        return pa.Table.from_pylist(cells, _CELL_ARROW_SCHEMA)

    def deliver(self, cells_df: DataFrame, hop: int = 1) -> GroupedData:
        """Group cells by destination. In the result, ``bucket`` holds the destination id."""
        num_relays = -(-self.destinations // self.fan_out**hop)
        if num_relays <= 1:
            return cells_df.groupBy("bucket")
        # Salt by source partition so a retried task picks the same relay regardless of row order.
        salted_df = cells_df.withColumn("relay", spark_partition_id() % num_relays)
        rebucketed_df = salted_df.groupBy("bucket", "relay").applyInArrow(
            lambda group: self.cells(*entries(group), hop=hop + 1), CELL_SCHEMA
        )
        return self.deliver(rebucketed_df, hop + 1)


def entries(cells: pa.Table) -> list[np.ndarray]:
    """Unpack one or more cells and concatenate them into one array per column."""
    unpacked = [unpack_columns(cell.as_py()) for cell in cells["cell"]]
    return [np.concatenate(column) for column in zip(*unpacked)]


def build_reply_address(sender: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two request columns: the destination and sequence number of each response."""
    return np.broadcast_to(sender, count), np.arange(count)


def unpack_ordered_responses(cells: pa.Table) -> list[np.ndarray]:
    """Return the response payload columns in request order, using the leading sequence number."""
    sequence_numbers, *columns = entries(cells)
    order = np.empty_like(sequence_numbers)
    order[sequence_numbers] = np.arange(len(sequence_numbers))
    return [column[order] for column in columns]
