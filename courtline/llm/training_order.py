"""Token sequences written to disk in their training order.

Texts are encoded, joined with an end-of-text token after each, and cut into sequences of one
length. A keyed Feistel permutation with cycle-walking maps each sequence's number to its global
slot, so the order is random, needs no table and can be worked out again from the key. A shard holds
a range of slots as records of one size: training reads shards front to back, and resumes at any slot
by its position alone.

Texts are encoded twice, first to count and then to write. That costs less than keeping all tokens
on disk in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.bpe import codec
from courtline.llm.words import mix, small_pieces
from courtline.session import exists

ROUNDS = 4


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots in ``range(size)`` for sequence numbers in ``range(size)``, one to one."""
    half = max((max(size - 1, 1).bit_length() + 1) // 2, 1)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    slots, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = slots[walking] >> bits, slots[walking] & mask
        for number in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        slots[walking] = left << bits | right
        walking = walking[slots[walking] >= size]  # outside: walk on along the cycle
    return slots.astype(np.int64)


def write_training_order(
    docs: DataFrame, vocabulary: str, folder: str, length: int = 1024, shard_records: int = 8192, key: int = 1,
    end_token: int = 50256, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Write the shards to the new ``folder``, and return one row per sequence.

    The shards exist when the call returns. Their list is written last, as the table ``<folder>/sequences``. It marks the
    order as whole, and reading it writes nothing. A folder that has one is refused.

    ``docs`` must be a stored table, since both passes have to see the same partitions; if they
    do not, the job fails. A shard is ``<folder>/<number>.bin`` with little-endian 16-bit tokens. A
    row has the sequence's slot, shard, byte offset in it, CRC-32, and the ids of its documents in
    order. The last sequence of a partition is filled up with end tokens. Null and empty texts are an
    end token alone. An empty table gives an empty list and no shard.
    """
    if exists(docs.sparkSession, f"{folder}/sequences"):
        raise FileExistsError(f"{folder} holds a training order already")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[int]]]:
        own = codec(vocabulary)
        for piece in small_pieces(batches, "text"):
            for number, content in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                yield number, [*own.encode(content or ""), end_token]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(len(ids) for _, ids in encoded(batches))
        yield pa.record_batch({"part": [TaskContext.get().partitionId()], "n": [-(-total // length)]})

    counted = {r["part"]: r["n"] for r in rows.mapInArrow(count, "part long, n long").collect()}  # a row per partition
    parts = sorted(counted)
    first = dict(zip(parts, accumulate([0, *[counted[p] for p in parts]]), strict=False))
    size = sum(counted.values())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        tokens: list[int] = []
        owners: list[tuple[int | None, int]] = []  # documents in the buffer, each with its end

        def records(n: int) -> pa.RecordBatch:
            nonlocal done, tokens, owners
            data = np.array(tokens[: n * length], "<u2").tobytes()
            lists, at = [], 0
            for end in range(length, n * length + 1, length):
                last = at
                while owners[last][1] < end and last + 1 < len(owners):
                    last += 1
                lists.append([number for number, _ in owners[at : last + 1]])
                at = last + (owners[last][1] <= end)
            slots = permute(np.arange(first[part] + done, first[part] + done + n), size, key)
            done += n
            tokens = tokens[n * length :]
            owners = [(number, end - n * length) for number, end in owners[at:]]
            return pa.record_batch({
                "shard": pa.array(slots // shard_records, pa.int32()), "slot": slots,
                "doc_ids": pa.array(lists, pa.list_(pa.int64())),
                "record": pa.array([data[i : i + 2 * length] for i in range(0, len(data), 2 * length)], pa.binary()),
            })

        for number, ids in encoded(batches):
            tokens += ids
            owners.append((number, len(tokens)))
            if len(tokens) >= 256 * length:
                yield records(len(tokens) // length)
        if tokens:
            tokens += [end_token] * (-len(tokens) % length)
            yield records(len(tokens) // length)
        if done != counted.get(part, 0):
            raise RuntimeError(f"partition {part} has changed since its sequences were counted")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive in slot order. A shard gets its name once it is whole, so a retry is safe."""
        store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        store.create_dir(root)
        shard, out, trial = -1, None, f"{root}/trial-{TaskContext.get().taskAttemptId()}"

        def close() -> None:
            if out:
                out.close()
                store.move(trial, f"{root}/{shard}.bin")

        for batch in batches:
            sums = []
            for number, record in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if number != shard:
                    close()
                    shard, out = number, store.open_output_stream(trial)
                out.write(record)
                sums.append(crc32(record))
            offsets = batch.column(1).to_numpy() % shard_records * (2 * length)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(offsets), pa.array(sums, pa.int64()), batch.column(2)],
                                             ["slot", "shard", "byte_offset", "crc32", "doc_ids"])
        close()

    written = (
        rows.mapInArrow(cut, "shard int, slot long, doc_ids array<long>, record binary")
        .repartitionById(max(-(-size // shard_records), 1), "shard").sortWithinPartitions("slot")
        .mapInArrow(write, "slot long, shard int, byte_offset long, crc32 long, doc_ids array<long>")
    )
    written.write.parquet(f"{folder}/sequences")
    return docs.sparkSession.read.schema(written.schema).parquet(f"{folder}/sequences")


def read_sequences(folder: str, slot: int, length: int = 1024, shard_records: int = 8192) -> Iterator[np.ndarray]:
    """Sequences in training order, from any slot on."""
    store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
    shard, skip = divmod(slot, shard_records)
    while store.get_file_info(f"{root}/{shard}.bin").type == fs.FileType.File:
        with store.open_input_file(f"{root}/{shard}.bin") as file:
            file.seek(skip * 2 * length)
            while record := file.read(2 * length):
                yield np.frombuffer(record, "<u2")
        shard, skip = shard + 1, 0
