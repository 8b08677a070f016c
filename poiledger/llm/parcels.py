"""Shuffle small per-word records by packing many of them into each row.

One Spark row per word would need several times the corpus size in shuffle space. Instead, a chunk's records
for each bucket are packed into one binary payload, byte-transposed so that Spark's shuffle compresses it well.

Payloads stay large at any scale because a chunk is split into at most ``2 ** fan_out_bits`` of them. With more
buckets than that, each additional shuffle partitions by the next bits of the bucket id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from poiledger.llm.arrays import run_offsets

PACKED_RECORDS_SCHEMA = "bucket bigint, parcel binary"


@dataclass(frozen=True)
class RecordPartitioner:
    """Hash-partitions records of type ``dtype`` into ``2 ** bits`` buckets."""

    dtype: np.dtype
    #: Returns a 64-bit hash per record, given the current bucket id. Equal hashes go to the same bucket.
    address: Callable[[np.ndarray, int], np.ndarray]
    bits: int
    fan_out_bits: int

    def pack(
        self, records: np.ndarray, bucket_id: int, bit_offset: int = 0
    ) -> pa.Table:
        """Pack ``records`` from ``bucket_id`` for the next shuffle. Any bucket id works for the first shuffle."""
        mask = 2 ** min(bit_offset + self.fan_out_bits, self.bits) - 2**bit_offset
        radix_keys = (
            (self.address(records, bucket_id) & np.uint64(mask))
            >> np.uint64(bit_offset)
        ).astype(np.uint16)
        order = np.argsort(radix_keys, kind="stable")
        offsets = run_offsets(radix_keys[order])
        record_bytes = (
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).take(order, axis=0)
        )
        buckets = radix_keys[order[offsets[:-1]]].astype(np.int64) << bit_offset | (
            bucket_id % 2**self.bits & ~mask
        )
        payloads = [
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.table({"bucket": buckets, "parcel": pa.array(payloads, pa.binary())})

    def deliver(
        self,
        packed: DataFrame,
        process_bucket: Callable[[np.ndarray, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle records to their final buckets and call ``process_bucket`` with each bucket's records and id."""
        for bit_offset in range(self.fan_out_bits, self.bits, self.fan_out_bits):
            packed = self._by_bucket(
                packed,
                lambda records, bucket_id, offset=bit_offset: self.pack(
                    records, bucket_id, offset
                ),
                PACKED_RECORDS_SCHEMA,
            )
        return self._by_bucket(packed, process_bucket, schema)

    def _by_bucket(
        self,
        packed: DataFrame,
        process_bucket: Callable[[np.ndarray, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        def unpack(key, table):
            # Sort so that record order is deterministic across task retries.
            payloads = sorted(table["parcel"].to_pylist())
            byte_planes = np.hstack(
                [
                    np.frombuffer(payload, np.uint8).reshape(self.dtype.itemsize, -1)
                    for payload in payloads
                ]
            )
            return process_bucket(
                np.ascontiguousarray(byte_planes.T).view(self.dtype).ravel(),
                key[0].as_py(),
            )

        return packed.groupBy("bucket").applyInArrow(unpack, schema)


def rebatch_records(
    batches: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Combine ``batches`` into non-empty chunks of roughly ``target_size`` records."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= target_size:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer)
