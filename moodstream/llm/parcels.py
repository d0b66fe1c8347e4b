"""All-to-all exchange of small numpy records between peers, using a bounded number of Spark rows per peer.

Records with the same next hop are batched into one *message*. Sending a message between every pair of peers would
make the row count quadratic in the number of peers and shrink messages to single records. Each peer therefore sends
to at most ``fan_out`` next hops (the ``stop`` column). With more peers than that, intermediate hops rebatch and
forward the records: each hop resolves one more digit of the recipient id, as in a butterfly network.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from moodstream.llm.batches import run_starts

MESSAGE_SCHEMA = "stop int, records binary, senders binary, recipients binary"
FAN_OUT = 512
_PAYLOAD_COLUMNS = ("records", "senders", "recipients")


@dataclass(frozen=True)
class Exchange:
    """Routes records between peers numbered from 0.

    Messages for a negative recipient id are forwarded without deserialisation, so they may hold any dtype.
    """

    n_parties: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("A party must be able to address at least two stops.")

    def send(
        self, records: np.ndarray, recipients: np.ndarray, sender: int
    ) -> pa.Table:
        """Batch records into ``MESSAGE_SCHEMA`` rows addressed to their first hop."""
        return _pack(
            records,
            np.full(len(records), sender, np.int32),
            recipients.astype(np.int32),
            self._strides()[0],
        )

    def deliver(self, messages: DataFrame, kind: np.dtype) -> GroupedData:
        """Route messages through the remaining hops and group them by recipient."""
        for stride in self._strides()[1:]:
            messages = _forward_messages(messages, kind, stride)
        return messages.groupBy("stop")

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.n_parties:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def receive(messages: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise messages, returning all records and the sender id of each."""
    return _unpack(messages["records"], kind), _unpack(
        messages["senders"], np.int32
    ).astype(np.int64)


def _forward_messages(messages: DataFrame, kind: np.dtype, stride: int) -> DataFrame:
    def repack(incoming: pa.Table) -> pa.Table:
        if incoming["stop"][0].as_py() < 0:
            return incoming
        return _pack(
            *map(
                _unpack,
                incoming.select(_PAYLOAD_COLUMNS).columns,
                (kind, np.int32, np.int32),
            ),
            stride,
        )

    return messages.groupBy("stop").applyInArrow(repack, MESSAGE_SCHEMA)


def _pack(
    records: np.ndarray, senders: np.ndarray, recipients: np.ndarray, stride: int
) -> pa.Table:
    """Batch records into one compressed message per next hop.

    The next hop takes its high digits, down to ``stride``, from the recipient id and the rest from the sender id.
    """
    next_hops = np.where(
        recipients < 0, recipients, recipients - recipients % stride + senders % stride
    )
    order = np.argsort(next_hops, kind="stable")
    starts = run_starts(next_hops[order])
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_by_hop(values: np.ndarray) -> pa.Array:
        bounds = pairwise([*starts.tolist(), len(values)])
        return pa.array(
            [compress(values[start:end].view(np.uint8)) for start, end in bounds],
            pa.binary(),
        )

    payload = {
        name: compress_by_hop(values[order])
        for name, values in zip(_PAYLOAD_COLUMNS, (records, senders, recipients))
    }
    return pa.table({"stop": next_hops[order[starts]], **payload})


def _unpack(packed: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(
        bytearray().join(
            map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
        ),
        kind,
    )
