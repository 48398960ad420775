"""Packing documents into fixed-length training sequences of balanced cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flowlens.llm.encoding import tokenizer_file
from flowlens.llm.text_encoder import read_tokenizer, text_encoder
from flowlens.llm.texts import read_documents

#: Tokens that are packed together; bounds a task's memory whatever its input.
BLOCK_TOKENS = 1 << 20


def sequence_rooms(tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences that hold ``tokens`` exactly.

    All are full but the last few, whose lengths are powers of two and so need no padding.
    """
    left = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]


def pack(lengths: Sequence[int], capacity: int, linear: float = 1.0,
         quadratic: float = 1 / 512) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill the sequences without a gap.

    A piece of n tokens costs ``linear * n + quadratic * n * n``, the shape of a transformer's work
    when attention stays within the document.  The longest piece goes to the cheapest sequence that
    has room for all of it.  If none has, the roomiest sequence takes what it can and the rest waits
    its turn.  Empty documents have no piece.
    """
    room = np.array(sequence_rooms(sum(lengths), capacity), np.int64)
    filled, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    waiting = [(-n, doc, 0) for doc, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    while waiting:
        short, doc, start = heapq.heappop(waiting)
        whole = np.flatnonzero(room >= -short)
        at = int(whole[np.argmin(cost[whole])]) if len(whole) else int(np.argmax(room))
        taken = min(-short, int(room[at]))
        yield doc, start, taken, at, int(filled[at])
        room[at] -= taken
        filled[at] += taken
        cost[at] += linear * taken + quadratic * taken * taken
        if taken < -short:
            heapq.heappush(waiting, (short + taken, doc, start + taken))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes documents, ends each with ``end_id``, and packs them into sequences.

    Returns one row per piece: the key, start (the document's ids before it), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit integers).  Each task
    packs its own rows in blocks, so nothing is shuffled and memory is bounded.  A null or empty text
    is a document of the end id alone; repeated rows are packed as often as they occur; other columns
    are left out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = T.StructType([docs.schema[key], *T.StructType.fromDDL(
        "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary").fields])
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        first_sequence = TaskContext.get().partitionId() << 36
        keys, ids, tokens = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first_sequence
            lengths = [len(x) // 4 for x in ids]
            rows = [(keys[doc], start, n, lengths[doc], first_sequence + at, offset, ids[doc][4 * start:4 * (start + n)])
                    for doc, start, n, at, offset in pack(lengths, capacity)]
            first_sequence += len(sequence_rooms(sum(lengths), capacity))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

        encode_all = text_encoder(vocabulary.value).encode_all
        for batch in batches:
            for one, encoded in zip(batch.column(0).to_pylist(), encode_all(batch.column(1)), strict=True):
                keys.append(one)
                ids.append(encoded + end)
                tokens += len(ids[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield packed()
                    keys, ids, tokens = [], [], 0
        if ids:
            yield packed()

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").alias("text to pack")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    pieces = pack_documents(read_documents(spark, data_dir), tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
