"""All-to-all shuffle of small records between Spark groups.

One row per record would be mostly overhead, so each sender packs all its records for a receiver
into one row. With millions of groups, even that leaves about one record per row. In that case,
senders and receivers are split into ranges of about the square root of the group count, and a relay
for each pair of ranges repacks the rows. This keeps rows densely packed, and each relay holds about
as much data as any other group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelkit.llm.batches import map_groups, run_starts

# Up to this many groups, sparsely packed rows cost less than the extra shuffle needed for relays.
DIRECT_GROUPS = 1 << 16

_OFFSET = np.uint16


@dataclass(frozen=True)
class Exchange:
    """Shuffle records with NumPy-typed ``fields``, relaying between ranges of ``span`` groups.

    A ``span`` of 1 disables relaying. When a row stores only the first group id of a range,
    ``offsets`` holds each record's group offset within that range.
    """

    fields: Mapping[str, type]
    span: int

    @classmethod
    def among(cls, num_groups: int, **fields: type) -> Exchange:
        return cls(fields, 1 if num_groups <= DIRECT_GROUPS else isqrt(num_groups) + 1)

    @property
    def schema(self) -> str:
        packed_fields = (f"{name} binary" for name in self._packed_types())
        return ", ".join(["sender bigint", "receiver bigint", *packed_fields])

    def send(self, sender: int, receivers: np.ndarray, *values: np.ndarray) -> pa.Table:
        """Pack a group's records into rows. Records for one receiver range should be contiguous."""
        offsets = receivers % self.span
        return self._pack(
            np.full(len(receivers), sender), receivers - offsets, [*values, offsets]
        )

    def deliver(self, df: DataFrame) -> GroupedData:
        """Group the packed rows by ``receiver``, routing them through relays if needed."""
        if self.span > 1:
            relays = df.withColumn("senders", F.expr(f"sender div {self.span}"))
            df = map_groups(
                relays.groupBy("senders", "receiver"), self._relay, self.schema
            )
        return df.groupBy("receiver")

    def receive(self, table: pa.Table) -> list[np.ndarray]:
        """Unpack a group into sender ids, then one array per field. Record order is unspecified."""
        senders, offsets, values = self._unpack(table)
        return [senders + offsets, *values]

    def _relay(self, table: pa.Table) -> pa.Table:
        senders, offsets, values = self._unpack(table)
        order = np.argsort(offsets, kind="stable")
        receivers = table["receiver"][0].as_py() + offsets[order].astype(np.int64)
        senders, *values = (array[order] for array in (senders, *values))
        offsets = senders % self.span
        return self._pack(senders - offsets, receivers, [*values, offsets])

    def _packed_types(self) -> dict[str, type]:
        return (
            {**self.fields, "offsets": _OFFSET} if self.span > 1 else dict(self.fields)
        )

    def _pack(
        self, senders: np.ndarray, receivers: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.Table:
        starts = run_starts(receivers)
        bounds = np.append(starts, len(receivers))
        columns = {
            "sender": senders[starts],
            "receiver": receivers[starts].astype(np.int64),
        }
        for (name, dtype), field in zip(self._packed_types().items(), values):
            field = field.astype(dtype)
            buffers = map(
                pa.py_buffer, ((bounds * field.itemsize).astype(np.int32), field)
            )
            columns[name] = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, *buffers]
            )
        return pa.table(columns)

    def _unpack(
        self, table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray | int, list[np.ndarray]]:
        dtypes = self._packed_types()
        values = {
            name: np.frombuffer(b"".join(table[name].to_numpy()), dtype)
            for name, dtype in dtypes.items()
        }
        first_field = next(iter(dtypes))
        record_counts = (
            pc.binary_length(table[first_field]).to_numpy()
            // values[first_field].itemsize
        )
        offsets = values.pop("offsets", 0)
        return (
            np.repeat(table["sender"].to_numpy(), record_counts),
            offsets,
            list(values.values()),
        )
