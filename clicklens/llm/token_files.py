"""Token ids in compressed, splittable files.

Documents are sorted by id over the files. A file row is a block of whole
documents: their ids and lengths, and their token ids in frames. A frame stores
ids less the frame's minimum in a fixed number of bits, wide enough for a given
share of them; the high bits of the few larger ones stand in an exception list.
``frame_starts`` tells where each frame begins, so that a reader can unpack part
of a block. The files are Parquet, so Spark commits them whole, any file system
holds them, and a block's ``start`` column serves as the index of a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.tokens import batches_by_size, token_ids, tokenizer_file
from clicklens.sources.tables import read_table, work_dir

FRAME_IDS = 8192
BLOCK_IDS = 65_536


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each value, without gaps, lowest bit first."""
    if width in (8, 16, 32):
        return values.astype(f"<u{width // 8}").tobytes()
    bits = (values[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(raw: memoryview, count: int, width: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(raw, f"<u{width // 8}", count).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(raw, np.uint8), count=count * width, bitorder="little")
    return (bits.reshape(count, width).astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)


def pack_frame(ids: np.ndarray, share: float) -> bytes:
    """A frame: minimum, count, width and number of exceptions as 32-bit
    integers, the exceptions' places and high bits, then the packed ids."""
    low = int(ids.min())
    values = ids - np.uint32(low)
    at = min(len(values) - 1, int(share * len(values)))
    width = int(np.partition(values, at)[at]).bit_length()
    high = values >> np.uint32(width) if width < 32 else np.zeros_like(values)
    odd = np.flatnonzero(high).astype("<u4")
    head = np.array([low, len(values), width, len(odd)], "<u4")
    return b"".join((head.tobytes(), odd.tobytes(), high[odd].astype("<u4").tobytes(), pack_bits(values, width)))


def unpack_frame(raw: memoryview) -> np.ndarray:
    low, count, width, odd = np.frombuffer(raw, "<u4", 4).tolist()
    places = np.frombuffer(raw, "<u4", odd, 16)
    high = np.frombuffer(raw, "<u4", odd, 16 + 4 * odd)
    values = unpack_bits(raw[16 + 8 * odd :], count, width)
    values[places] |= high << np.uint32(width)
    return values + np.uint32(low)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 2,
    share: float = 0.99,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to
    the new folder ``path`` in ascending order of their ids.

    A null text counts as empty and gives the end id alone. Rows with equal ids
    are kept, in order of their texts; null ids come first. Other columns are
    not read. ``share`` is the part of a frame's ids that its width must hold."""
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = ["part", "block", "start", "n_tokens", "ids", "lengths", "frame_starts", "frames"]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer).encode
        part, block, start = TaskContext.get().partitionId(), 0, 0

        def packed(ids: list, tokens: list[bytes], kind_of_id: pa.DataType) -> pa.RecordBatch:
            nonlocal block, start
            lengths = [len(x) // 4 for x in tokens]
            values = np.frombuffer(b"".join(tokens), "<u4")
            frames = [pack_frame(values[a : a + FRAME_IDS], share) for a in range(0, len(values), FRAME_IDS)]
            starts = np.cumsum([0, *map(len, frames)]).tolist()
            row = [part, block, start, len(values), ids, lengths, starts, b"".join(frames)]
            block, start = block + 1, start + len(values)
            own = [k or pa.list_(kind_of_id) for k in kinds]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, own)], names)

        ids, tokens, held, kind_of_id = [], [], 0, None
        for batch in batches:
            kind_of_id = batch.schema.field(0).type
            names_of_docs = iter(batch.column(0).to_pylist())
            for group in batches_by_size(batch.column(1).to_pylist()):
                for encoded in encode(group):
                    ids.append(next(names_of_docs))
                    tokens.append(encoded + end)
                    held += len(encoded) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield packed(ids, tokens, kind_of_id)
                        ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, kind_of_id)

    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        run,
        f"part int, block int, start bigint, n_tokens bigint, ids array<{kind}>, lengths array<bigint>, "
        "frame_starts array<bigint>, frames binary",
    ).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """The documents in the files: id, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids,
    the end id last). Blocks are unpacked independently, in any task."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    earlier = Window.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy(F.col("part").alias("in_part")).agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("in_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))  # a row per file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, lengths, starts = (batch.column(c)[i].as_py() for c in (1, 3, 4))
                raw = memoryview(batch.column(5)[i].as_buffer())
                values = np.concatenate([unpack_frame(raw[a:b]) for a, b in zip(starts, starts[1:])]).astype("<u4").tobytes()
                ends = np.cumsum([0, *lengths]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pc.list_flatten(batch.column(2).slice(i, 1)),
                        pa.array([start + a for a in ends[:-1]], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([values[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    [id_column, "start", "n_tokens", "tokens"],
                )

    placed = blocks.join(parts, blocks.part == parts.in_part)
    return placed.select(
        "part", (F.col("start") + F.col("before")).alias("start"), "ids", "lengths", "frame_starts", "frames"
    ).mapInArrow(run, f"`{id_column}` {kind}, start bigint, n_tokens bigint, tokens binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files and read back: where each document
    stands in the stream of ids, and a checksum of its ids."""
    path = work_dir(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
