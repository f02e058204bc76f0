"""Token ids of a corpus as binary blocks with Elias-Fano document boundaries.

A token store is a folder of Parquet files. Each row is a block: the ids of consecutive documents as
one array of two- or four-byte little-endian integers, and, Elias-Fano coded, where each document
begins and its doc_id. Blocks follow each other in ascending doc_id, so the store is one long id
array; a document's place in it is its block's start, a running sum of block lengths, plus its
boundary in the block. No table of 64-bit offsets is kept.

Blocks are written by independent tasks through Spark's file committer: a lost executor repeats its
own blocks only, and no half-written file ever counts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from churnlab import workspace
from churnlab.llm.common import documents, map_batches
from churnlab.llm.elias_fano import EliasFano
from churnlab.llm.tokenizing import PieceEncoder

#: Bytes of text that a block takes; a longer document has a block of its own.
BLOCK_BYTES = 4 << 20
END_ID = 0
_CODED = pa.struct([("n", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
#: first_id: the smallest doc_id, from which the coded ones are counted; n_null documents without one come before it.
BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
                   ("ids", pa.binary()), ("starts", _CODED), ("n_null", pa.int64()), ("first_id", pa.int64()), ("doc_ids", _CODED)])
SCHEMA = from_arrow_schema(BLOCK)
_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder for the life of a worker process, which thus keeps the words it has learned."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core already
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encode_blocks(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """Blocks from batches of (doc_id, text) in ascending doc_id, nulls first."""
    encoder, shard, k = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_BYTES, "right")))
            part = batch.slice(at, upto - at)
            ids, counts = encoder.encode(part.column(1))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, END_ID)
            starts = np.concatenate([[0], (ends + np.arange(1, len(ends) + 1))[:-1]])
            doc_ids = part.column(0).drop_null().to_numpy()
            first = int(doc_ids[0]) if len(doc_ids) else 0
            width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "block": k, "n_docs": part.num_rows, "n_ids": len(ids), "width": width,
                "ids": ids.astype(f"<u{width}").tobytes(), "starts": asdict(EliasFano.encode(starts)),
                "n_null": part.column(0).null_count, "first_id": first,
                "doc_ids": asdict(EliasFano.encode(doc_ids - first))}], schema=BLOCK)
            at, k = upto, k + 1


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every document, appends END_ID to each and writes a token store to the new folder ``path``.

    A null text counts as empty and leaves the end id only. Documents with equal ids stand side by
    side, in an order that follows from their texts; other columns are not stored.
    """
    tie = F.xxhash64(F.col(f"`{text}`"))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"), tie.alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    blocks = map_batches(ordered, lambda batches: encode_blocks(batches, tokenizer_file), SCHEMA)
    blocks.write.option("compression", "zstd").parquet(path)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            ids = np.frombuffer(b["ids"], f"<u{b['width']}").astype("<u4")
            starts, coded = EliasFano(**b["starts"]).values(), EliasFano(**b["doc_ids"]).values() + b["first_id"]
            ends = np.append(starts[1:], b["n_ids"])
            n = len(starts)
            yield pa.RecordBatch.from_pydict({
                "shard": np.full(n, b["shard"], np.int32), "block": np.full(n, b["block"], np.int32),
                "doc_id": pa.array([None] * b["n_null"] + coded.tolist(), pa.int64()), "start": starts,
                "n_tokens": ends - starts, "ids_crc32": np.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], np.int64)})


def read_spans(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start in the store's id array, n_tokens, ids_crc32."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    # block starts: sums over the shards, of which there are as many as writing tasks, then within each
    lengths = blocks.select("shard", "block", "n_ids")
    shards = lengths.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(W.orderBy("shard")) - F.col("n")).alias("shard_start"))
    in_shard = F.sum("n_ids").over(W.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    at = lengths.withColumn("in_shard", in_shard).join(shards, "shard").select(
        "shard", "block", (F.col("in_shard") + F.col("shard_start")).alias("block_start"))
    spans = map_batches(blocks, _spans, "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return spans.join(at, ["shard", "block"]).select("doc_id", (F.col("block_start") + F.col("start")).alias("start"),
                                                     "n_tokens", "ids_crc32")


def store_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Writes ``docs`` to a new token store in the shared folder and reports its documents from the files.

    The tokenizer file defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names on the
    driver; executors need it at the same path.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = workspace.fresh_dir(docs.sparkSession, "token_store")
    write_tokens(docs, path, tokenizer_file)
    return read_spans(docs.sparkSession, path)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in a new token store of the corpus."""
    return store_tokens(documents(spark, data_dir))
