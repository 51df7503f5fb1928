"""Shuffle one small record per word of a corpus without the overhead of one Spark row per word.

Each task converts its texts to records one slab (a batch of documents) at a time. Records from a slab that belong
to the same bucket are serialized into a single binary row, called a packet. Spark groups the packets, and NumPy
processes one bucket at a time. A slab or bucket covers 4 MiB of text, growing to 25 MB for a 100 TB corpus.

Records are stored as an int64 matrix with one row per field.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.arrays import mix64, find_runs
from riskflow.llm.batches import limit_arrow_batches, to_utf8_bytes
from riskflow.runtime import task_slots

SLAB_BYTES_SETTING = "spark.riskflow.slabBytes"
FAN_OUT_BITS_SETTING = "spark.riskflow.fanOutBits"

_SLAB_BYTES = 4 << 20
_FAN_OUT_BITS = 12
_MAX_TASKS_PER_SLAB = 32
_BYTES_PER_TEXT = 16
_BYTES_PER_WORD = 6
_PACKET_SCHEMA = "address int, packet binary"

Records = np.ndarray


@dataclass(frozen=True)
class Slab:
    """A batch of whole documents from one partition, identified by a globally unique ``number``."""

    number: int
    doc_ids: np.ndarray
    texts: list[bytes]


@dataclass(frozen=True)
class Buckets:
    """Hash partitioner that assigns records to ``2 ** bits`` buckets by the leading bits of their ``route`` hash.

    With very many buckets, packets would shrink to single records, so the shuffle runs in multiple stages. Each
    stage resolves ``fan_out_bits`` of the bucket address and merges the packets that share an address.
    """

    route: Callable[[Records], np.ndarray]
    bits: int
    fan_out_bits: int
    slab_bytes: int
    n_tasks: int

    @classmethod
    def for_texts(
        cls, docs: DataFrame, route: Callable[[Records], np.ndarray]
    ) -> "Buckets":
        """Create a partitioner with about one bucket per slab, and enough buckets to keep the cluster busy.

        For very large corpora, the slab size grows until the number of slabs is at most the number of words per
        slab. This bounds skew: a hot key emitted by every slab at most doubles the size of its bucket.
        """
        spark = docs.sparkSession
        total_bytes = (
            docs.agg(F.sum(F.length(to_utf8_bytes("text")) + _BYTES_PER_TEXT)).first()[
                0
            ]
            or 1
        )
        slab_bytes = _get_int_setting(
            spark,
            SLAB_BYTES_SETTING,
            max(_SLAB_BYTES, math.isqrt(total_bytes * _BYTES_PER_WORD)),
        )
        n_tasks = min(
            task_slots(spark), math.ceil(_MAX_TASKS_PER_SLAB * total_bytes / slab_bytes)
        )
        bits = math.ceil(math.log2(max(total_bytes / slab_bytes, n_tasks, 2)))
        return cls(
            route,
            bits,
            _get_int_setting(spark, FAN_OUT_BITS_SETTING, _FAN_OUT_BITS),
            slab_bytes,
            n_tasks,
        )

    def scatter(self, docs: DataFrame, map_fn: Callable[[Slab], Records]) -> DataFrame:
        """Build packets for all documents with a non-null id. Sorting keeps slabs deterministic across task retries."""

        def scatter_slabs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for slab in _iter_slabs(batches, self.slab_bytes):
                source_address = int(mix64(np.array([slab.number]))[0]) >> (
                    64 - self.bits
                )
                yield from self._pack(map_fn(slab), source_address).to_batches()

        limit_arrow_batches(docs.sparkSession)
        texts = docs.filter(F.isnotnull("doc_id")).select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
        return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
            scatter_slabs, _PACKET_SCHEMA
        )

    def relay(
        self,
        packets: DataFrame,
        transform_fn: Callable[[Records], Records],
        target: "Buckets",
    ) -> DataFrame:
        """Transform each bucket's records and repack them for ``target``, which must have the same bucket count."""

        def relay_bucket(address: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
            return target._pack(transform_fn(_unpack(bucket)), address[0].as_py())

        return self._delivered(packets).applyInArrow(relay_bucket, _PACKET_SCHEMA)

    def gather(
        self, packets: DataFrame, reduce_fn: Callable[[Records], pa.Table], schema: str
    ) -> DataFrame:
        """Convert each bucket's records to output rows with ``reduce_fn``."""

        def gather_bucket(bucket: pa.Table) -> pa.Table:
            return reduce_fn(_unpack(bucket))

        return self._delivered(packets).applyInArrow(gather_bucket, schema)

    def _delivered(self, packets: DataFrame, stage: int = 1) -> GroupedData:
        """Group packets by bucket. Addresses are assigned round-robin, as hashing so few keys would skew the tasks."""
        by_address = packets.repartitionById(self.n_tasks, "address").groupBy("address")
        if stage * self.fan_out_bits >= self.bits:
            return by_address

        def repack_group(address: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return self._pack(_unpack(group), address[0].as_py(), stage)

        return self._delivered(
            by_address.applyInArrow(repack_group, _PACKET_SCHEMA), stage + 1
        )

    def _pack(self, records: Records, address: int, stage: int = 0) -> pa.Table:
        stage_mask = ((1 << self.fan_out_bits) - 1) << (stage * self.fan_out_bits)
        bucket_ids = (self.route(records).view(np.uint64) >> (64 - self.bits)).view(
            np.int64
        )
        addresses = (bucket_ids & stage_mask) | (address & ~stage_mask)
        order = np.argsort(addresses, kind="stable")
        starts, lengths = find_runs(addresses[order])
        packets = [
            _encode_packet(records.take(order[i : i + length], axis=1))
            for i, length in zip(starts, lengths)
        ]
        columns = pa.array(addresses[order[starts]], pa.int32()), pa.array(
            packets, pa.binary()
        )
        return pa.table(columns, names=["address", "packet"])


def as_records(*fields: np.ndarray | int) -> Records:
    """Stack the fields into a record matrix, broadcasting scalars to all records."""
    records = np.empty((len(fields), len(fields[0])), np.int64)
    for row, field in zip(records, fields):
        row[:] = field
    return records


def sort_by_first_field(records: Records) -> Records:
    """Sort records by their first field, which groups equal keys and compresses best."""
    return records.take(np.argsort(records[0]), axis=1)


def _get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))


def _iter_slabs(batches: Iterator[pa.RecordBatch], slab_bytes: int) -> Iterator[Slab]:
    slab_ids = count(TaskContext.get().partitionId() << 32)
    doc_ids, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            doc_ids.append(doc_id)
            texts.append(text)
            buffered_bytes += len(text) + _BYTES_PER_TEXT
            if buffered_bytes >= slab_bytes:
                yield Slab(next(slab_ids), np.array(doc_ids), texts)
                doc_ids, texts, buffered_bytes = [], [], 0
    if texts:
        yield Slab(next(slab_ids), np.array(doc_ids), texts)


def _encode_packet(records: Records) -> bytes:
    """Delta-encode the first field, store the others as offsets from their minimum, and drop all-zero byte planes."""
    bases = records.min(axis=1)
    deltas = records - bases[:, None]
    deltas[0] = np.diff(deltas[0], prepend=0)
    used_bits = np.bitwise_or.reduce(deltas, axis=1)
    header = np.concatenate((records.shape, bases, used_bits))
    return header.tobytes() + _byte_planes(deltas)[_used_planes(used_bits)].tobytes()


def _decode_packet(packet: bytes) -> Records:
    n_fields, n_records = np.frombuffer(packet, np.int64, 2)
    bases, used_bits = np.frombuffer(packet, np.int64, 2 * n_fields, offset=16).reshape(
        2, n_fields
    )
    deltas = np.zeros((n_fields, n_records), np.int64)
    planes = np.frombuffer(packet, np.uint8, offset=16 * (n_fields + 1))
    _byte_planes(deltas)[_used_planes(used_bits)] = planes.reshape(-1, n_records)
    deltas[0] = np.cumsum(deltas[0])
    return deltas + bases[:, None]


def _byte_planes(records: Records) -> np.ndarray:
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)


def _used_planes(used_bits: np.ndarray) -> np.ndarray:
    return used_bits.view(np.uint8).reshape(-1, 8) > 0


def _unpack(packets: pa.Table) -> Records:
    return np.concatenate(
        [_decode_packet(packet.as_py()) for packet in packets["packet"]], axis=1
    )
