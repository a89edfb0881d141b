"""Token ids as length-delimited binary records, with an index for shuffled reads.

A folder of records holds, for each shard, two files:

``*.records``
    one frame for each document: payload length (unsigned 64-bit), masked
    checksum of those eight bytes (unsigned 32-bit), payload, masked checksum of
    the payload. The payload is the document's ids, little-endian, two or four
    bytes each (as many as the vocabulary needs).
``*.index``
    one entry for each document: its id, whether the id is known, the frame's
    offset and the number of ids. A reader can seek to any document.

``manifest`` is a small Parquet table that lists the shards in document order.
Only files that it lists count, so what a failed or repeated task leaves behind
is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copurchase.llm.words import word_ids

INDEX = np.dtype([("doc_id", "<i8"), ("known", "<u8"), ("offset", "<u8"), ("n_tokens", "<u8")])
MANIFEST = "shard int, name string, width int, docs long, tokens long"
#: Rows handed to Spark at once when reading back.
READ_ROWS = 2_000


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_frame(file) -> bytes:
    """The payload at the file's position; ValueError if lengths or checksums don't hold."""
    head = file.read(12)
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("a record's length is damaged")
    size = struct.unpack("<Q", head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or masked(body[:size]) != struct.unpack("<I", body[size:])[0]:
        raise ValueError("a record's payload is damaged")
    return body[:size]


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into records under ``folder``; returns the manifest.

    ``tokenizer`` is the JSON definition. Documents lie in ascending ``doc_id``
    order, unknown ids first, repeated ids in the order of their texts' hashes.
    A null text counts as empty and gives the end id alone. An empty table gives
    an empty manifest. ``folder`` must be one that all executors share.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, names = word_ids(definition.value, end_id), None, None
        entries, at = [], 0
        for batch in batches:
            if names is None:
                end = np.array([end_id], encoder.dtype).tobytes()
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path, recursive=True)
                names = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
                out = store.open_output_stream(f"{path}/{names}.records")
            for doc_id, known, text in zip(batch["doc_id"], batch["known"], batch["text"]):
                payload = encoder.text_ids(text) + end
                entries.append((doc_id, known, at, len(payload) // encoder.dtype.itemsize))
                at += out.write(data := frame(payload)) or len(data)
        if names is not None:
            out.close()
            index = np.array(entries, INDEX)
            with store.open_output_stream(f"{path}/{names}.index") as out:
                out.write(index.tobytes())
            yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "name": names, "width": encoder.dtype.itemsize, "docs": len(index), "tokens": int(index["n_tokens"].sum())})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().cast("int").alias("known"), text.alias("text"), F.xxhash64(text).alias("tie"))
    order = ("known", "doc_id", "tie")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """Every record under ``folder``: ``doc_id``, ``start`` (ids before it in the whole
    output), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    With a ``seed`` each shard is read in a shuffled order through its index.
    Lengths and checksums are verified.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.itertuples()):
            with store.open_input_stream(f"{path}/{shard.name}.index") as file:
                index = np.frombuffer(file.read(), INDEX)
            starts = shard.start + np.cumsum(index["n_tokens"]) - index["n_tokens"]
            order = np.arange(len(index)) if seed is None else np.random.default_rng([seed, shard.shard]).permutation(len(index))
            with store.open_input_file(f"{path}/{shard.name}.records") as file:
                for lot in np.array_split(order, len(order) // READ_ROWS + 1):
                    ids = []
                    for k in lot:
                        file.seek(int(index["offset"][k]))
                        ids.append(np.frombuffer(read_frame(file), f"<u{shard.width}").astype("<u4").tobytes())
                    part = index[lot]
                    yield pd.DataFrame({"doc_id": pd.array(part["doc_id"], "Int64").astype("Int64"), "start": starts[lot], "n_tokens": part["n_tokens"].astype("i8"), "ids": ids}).assign(doc_id=lambda f: f["doc_id"].mask(part["known"] == 0))

    spread = shards.repartition(max(1, manifest.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
