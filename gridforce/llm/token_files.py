"""Token files: the ids of all documents in order of doc_id, in independently coded blocks.

A file starts with MAGIC and holds blocks of whole documents, then a zlib-compressed directory, the
directory's length (8 bytes) and MAGIC again. The directory has the frequency table that all blocks of the
file share and, for each block, a checkpoint: where it lies, its number of ids and documents, and the
checksum of its bytes. A block is the doc_ids, ids per document, final rANS states and words. So any task
can decode any block with the directory alone.

Files are written under names of their own, and only those of tasks that ended well enter the list of
blocks; a task that runs again does no harm.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridforce.llm.range_coding import LANES, Frequencies
from gridforce.llm.tokens import encoder
from gridforce.llm.words import pieces
from gridforce.session import new_folder, stage_table

MAGIC = b"TOKRANS1"
END_ID = 1
BLOCK_IDS = 1 << 18
#: Blocks that one task decodes, on average.
TASK_BLOCKS = 8
#: Ids after which a task begins a new file, so that its memory is bounded.
FILE_IDS = 1 << 24

_BLOCKS = "task int, part int, path string, block int, n_ids long, before long"


def _block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, table: Frequencies) -> bytes:
    states, words = table.encode(ids)
    return doc_ids.astype("<i8").tobytes() + lengths.astype("<i8").tobytes() + states.astype("<u8").tobytes() + words.astype("<u4").tobytes()


def write_file(path: str, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Write one file; returns the number of ids of each block and of all blocks before it."""
    system, name = fs.FileSystem.from_uri(path)
    table = Frequencies.counted(np.bincount(ids))
    ends = np.cumsum(lengths)
    directory, found, first, before = [], [], 0, 0
    with system.open_output_stream(name) as out:
        at = out.write(MAGIC)
        while first < len(lengths):
            last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_IDS, "right")))
            upto = int(ends[last - 1])
            data = _block(doc_ids[first:last], lengths[first:last], ids[before:upto], table)
            out.write(data)
            directory.append((at, len(data), upto - before, last - first, zlib.crc32(data)))
            found.append((upto - before, before))
            at, first, before = at + len(data), last, upto
        packed = zlib.compress(b"".join([
            struct.pack("<QQ", len(table.symbols), len(directory)), table.symbols.astype("<u4").tobytes(),
            table.frequencies.astype("<u4").tobytes(), np.array(directory, dtype="<i8").tobytes()]))
        out.write(packed + struct.pack("<Q", len(packed)) + MAGIC)
    return found


def read_directory(source) -> tuple[Frequencies, np.ndarray]:
    """The frequency table and the checkpoints of an open file."""
    source.seek(source.size() - 16)
    length, magic = struct.unpack("<Q8s", source.read(16))
    if magic != MAGIC:
        raise ValueError("not a token file, or one cut short")
    source.seek(source.size() - 16 - length)
    data = zlib.decompress(source.read(length))
    symbols, blocks = struct.unpack_from("<QQ", data)
    table = np.frombuffer(data, "<u4", 2 * symbols, 16)
    return Frequencies(table[:symbols], table[symbols:]), np.frombuffer(data, "<i8", 5 * blocks, 16 + 8 * symbols).reshape(-1, 5)


def read_block(source, table: Frequencies, checkpoint: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, ids per document and ids of one block."""
    at, size, n, docs, checksum = checkpoint.tolist()
    source.seek(at)
    data = source.read(size)
    if zlib.crc32(data) != checksum:
        raise ValueError(f"damaged block at byte {at}")
    head = np.frombuffer(data, "<i8", 2 * docs)
    states = np.frombuffer(data, "<u8", LANES, 16 * docs)
    return head[:docs], head[docs:], table.decode(states, np.frombuffer(data, "<u4", -1, 16 * docs + 8 * LANES), n)


def _written(folder: str, definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        task, part = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{task:06d}-{part:04d}-{uuid.uuid4().hex}.tok"
            found = write_file(path, *(np.concatenate(x) for x in (doc_ids, lengths, ids)))
            rows = [(task, part, path, k, n, before) for k, (n, before) in enumerate(found)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["task", "part", "path", "block", "n_ids", "before"]).cast(
                pa.schema([("task", pa.int32()), ("part", pa.int32()), ("path", pa.string()), ("block", pa.int32()), ("n_ids", pa.int64()), ("before", pa.int64())]))

        for batch in batches:
            for piece in pieces(batch.column(1)):
                own, n = encode(piece)
                doc_ids.append(batch.column(0).slice(piece.first_row, len(piece)).to_numpy(zero_copy_only=False))
                ids.append(np.insert(own, np.cumsum(n), END_ID).astype(np.uint16 if own.max(initial=0) < 1 << 16 else np.int32))
                lengths.append(n + 1)
                held += len(ids[-1])
                if held >= FILE_IDS:
                    yield flush()
                    doc_ids, lengths, ids, held, part = [], [], [], 0, part + 1
        if held:
            yield flush()

    return run


def write_tokens(docs: DataFrame, folder: str, definition: str) -> DataFrame:
    """Encode all texts and write them to new files in `folder`, which all executors must share.

    `docs` needs `doc_id` (not null) and `text`; further columns are ignored, null texts count as empty, and
    repeated rows are written again. `definition` is the JSON text of a tokenizer. Every document gets its
    ids and END_ID. Returns the list of blocks, with the number of ids in all blocks before each.
    """
    spark = docs.sparkSession
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = stage_table(ordered.mapInArrow(_written(folder, spark.sparkContext.broadcast(definition)), _BLOCKS), "blocks")
    earlier = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("task", "part").agg(F.sum("n_ids").alias("n")).select(
        "task", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return blocks.join(files, ["task", "part"]).select("path", "block", (F.col("offset") + F.col("before")).alias("start"))


def _documents(with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, start in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    table, checkpoints = read_directory(source)
                    doc_ids, lengths, ids = read_block(source, table, checkpoints[block])
                ends = np.cumsum(lengths)
                ids = ids.astype("<u4")
                columns = [pa.array(doc_ids), pa.array(start + ends - lengths), pa.array(lengths)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids.astype(np.int32))))
                else:
                    columns.append(pa.array([zlib.crc32(ids[b - n : b]) for b, n in zip(ends, lengths, strict=True)], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids" if with_ids else "ids_crc32"])

    return run


def read_tokens(blocks: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents from the listed blocks: doc_id, start (ids before it), n_tokens and its ids or their checksum."""
    last = "ids array<int>" if with_ids else "ids_crc32 long"
    # The list is small but its blocks are not: a fixed number of tasks keeps Spark from merging them.
    tasks = 1 + blocks.count() // TASK_BLOCKS
    return blocks.repartition(tasks, "path", "block").mapInArrow(_documents(with_ids), f"doc_id long, start long, n_tokens long, {last}")


def token_report(docs: DataFrame, definition: str) -> DataFrame:
    """Write all documents to token files in the workspace and describe them as read back."""
    return read_tokens(write_tokens(docs, new_folder(docs.sparkSession, "tokens"), definition), with_ids=False)
