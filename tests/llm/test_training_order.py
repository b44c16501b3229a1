import os
import zlib
from itertools import chain

import numpy as np
import pytest

from courtline.llm import bpe
from courtline.llm.training_order import permute, read_sequences, write_training_order
from tests.llm.helpers import documents


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000, 4097])
def test_permutation_is_one_to_one_and_keyed(size):
    slots = permute(np.arange(size), size, key=3)
    assert sorted(slots) == list(range(size))
    if size > 16:
        assert list(slots) != list(permute(np.arange(size), size, key=4)) != list(range(size))


def test_shards_hold_every_token_once(spark, scratch):
    vocabulary = bpe.read_vocabulary()
    own = bpe.codec(vocabulary)
    rows = [(i, f"text {i} " * (i * 7 % 50)) for i in range(90)] + [(None, "no id"), (7, None), (8, ""), (8, "")]
    stored = f"{scratch}/docs"
    documents(spark, rows).write.parquet(stored)
    docs = spark.read.parquet(stored)
    options = {"length": 16, "shard_records": 10}
    order = write_training_order(docs, vocabulary, f"{scratch}/order", **options)
    shards = {name: os.stat(f"{scratch}/order/{name}").st_mtime_ns for name in os.listdir(f"{scratch}/order") if name.endswith(".bin")}
    got = order.collect()
    assert len(shards) == -(-len(got) // 10)
    assert {name: os.stat(f"{scratch}/order/{name}").st_mtime_ns for name in shards} == shards  # reading writes nothing
    with pytest.raises(FileExistsError):
        write_training_order(docs, vocabulary, f"{scratch}/order", **options)
    assert sorted(r.slot for r in got) == list(range(len(got)))
    read = list(read_sequences(f"{scratch}/order", 0, **options))
    assert len(read) == len(got)
    for r in got:
        assert (r.shard, r.byte_offset) == (r.slot // 10, r.slot % 10 * 32) and zlib.crc32(read[r.slot].tobytes()) == r.crc32
    texts = sorted(own.decode(list(ids)) for ids in _documents(docs, own, read, got))
    assert texts == sorted(t or "" for _, t in rows)
    assert all((a == b).all() for a, b in zip(read_sequences(f"{scratch}/order", 23, **options), read[23:], strict=True))
    assert {i for r in got for i in r.doc_ids} == {i for i, _ in rows}
    assert write_training_order(docs.limit(0), vocabulary, f"{scratch}/none").count() == 0


def _documents(docs, own, read, got):
    """Put the sequences back in the order in which they were cut, and split them at end tokens."""
    slots = permute(np.arange(len(read)), len(read), key=1)
    tokens = list(chain.from_iterable(read[s] for s in slots))
    found, current = [], []
    for t in tokens:
        if t == 50256:
            found.append(current)
            current = []
        else:
            current.append(int(t))
    filling = len(found) - docs.count()
    for _ in range(filling):
        found.remove([])
    return found
