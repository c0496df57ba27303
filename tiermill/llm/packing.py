"""Bin-pack tokenized documents into sequences, splitting only those that exceed the capacity.

Spark aggregates the pieces into a length histogram, from which :mod:`tiermill.llm.packing_plan`
allocates slots. Each partition (the ``lane`` column) numbers its pieces of each length locally,
then adds the counts from preceding partitions to get a global rank. Each piece looks up its
sequence and offset within its current partition, so no task has to collect all the pieces of one
length or one sequence.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermill import scratch
from tiermill.errors import DataCheckError
from tiermill.llm.batches import to_valid_utf8, rechunk_batches, small_batches
from tiermill.llm.packing_plan import plan_packing
from tiermill.llm.tokenizing import BatchTokenizer
from tiermill.operators.joins import join_lookup

log = logging.getLogger(__name__)

# Tokenization needs several times the input text size in memory.
_TOKENIZED_BYTES = 10 << 20
_DOCS_PER_BATCH = 1000
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Above this capacity, lengths are bucketed to bound the number of packing patterns.
_MAX_PLANNED_LENGTHS = 2048
_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append EOS, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32); other columns are dropped. Null or empty text
    yields one piece containing only ``eos_token_id``. Every row produces its own pieces, including
    duplicates and rows with a null id. Empty input returns an empty DataFrame. The tokenizer file
    is read on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def iter_pieces(doc_ids: pa.Array, encoded: pa.Array) -> Iterator[tuple]:
        for doc_id, doc_tokens in zip(doc_ids.to_pylist(), encoded):
            token_ids = np.append(doc_tokens.values.to_numpy(), eos_token_id).astype(
                _TOKEN_ID_DTYPE
            )
            for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                piece_tokens = token_ids[start : start + capacity]
                yield doc_id, piece_index, start, len(
                    piece_tokens
                ), piece_tokens.tobytes()

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_json)
        for batch in rechunk_batches(batches, _TOKENIZED_BYTES):
            doc_ids = batch["doc_id"]
            encoded = tokenizer.encode(batch["text"])
            # Arrow would otherwise hold this memory for the lifetime of the Python worker.
            pa.default_memory_pool().release_unused()
            for chunk_start in range(0, len(doc_ids), _DOCS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _DOCS_PER_BATCH)
                pieces = pa.array(
                    iter_pieces(doc_ids[chunk], encoded[chunk]), _PIECE_TYPE
                )
                yield pa.RecordBatch.from_struct_array(pieces)

    texts = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Rows of equal
    length, including duplicates, are assigned slots in read order. Raises :class:`DataCheckError`
    if a length is null or not between 1 and ``capacity``. Other columns are preserved unless their
    names collide with an added column. Empty input returns an empty DataFrame.

    If ``capacity`` exceeds 2048, lengths are bucketed and an extra shuffle removes the gaps.
    """
    bucket_width = math.ceil(capacity / _MAX_PLANNED_LENGTHS)
    length_bucket = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(capacity // bucket_width)
    )
    sized_pieces = pieces.select(
        F.struct("*").alias("row"),
        F.when(F.col("length").between(1, capacity), length_bucket).alias("size"),
        F.monotonically_increasing_id().alias("place"),
    )
    indexed_pieces = sized_pieces.sortWithinPartitions("size", "place").withColumns(
        {"lane": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    with small_batches(pieces.sparkSession):
        materialized_pieces = scratch.materialize(indexed_pieces, "pieces")
    partition_counts = materialized_pieces.groupBy("size", "lane").agg(
        F.count("*").alias("count"), F.min("place").alias("first_place")
    )
    plan = plan_packing(_build_histogram(partition_counts, capacity // bucket_width))
    log.info("planned %d sequences of up to %d tokens", plan.n_sequences, capacity)

    def lookup_slots(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = plan.slots_of(sizes.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    rank_offsets = scratch.materialize(
        _compute_rank_offsets(partition_counts), "shifts"
    )
    rank = F.col("place") + F.col("shifts")[F.col("size")]
    slot = F.arrow_udf(lookup_slots, "struct<sequence_id: long, offset: long>")(
        "size", "rank"
    )
    offset = F.col("slot.offset")
    if bucket_width > 1:
        sequence_window = Window.partitionBy("slot.sequence_id").orderBy(offset)
        offset = F.sum("row.length").over(sequence_window) - F.col("row.length")
    passthrough_names = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    passthrough_columns = (F.col("row")[name].alias(name) for name in passthrough_names)
    # Without explode, Spark would inline rank into the UDF call and buffer "shifts" with every row.
    return (
        join_lookup(materialized_pieces, rank_offsets, ["lane"], "inner")
        .select("row", "size", F.explode(F.array(rank)).alias("rank"))
        .withColumn("slot", slot)
        .select(*passthrough_columns, "slot.sequence_id", offset.alias("offset"))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_histogram(partition_counts: DataFrame, max_size: int) -> np.ndarray:
    histogram = np.zeros(max_size + 1, np.int64)
    for size, count in partition_counts.groupBy("size").sum("count").collect():
        if size is None:
            raise DataCheckError(f"{count} pieces have no length that fits a sequence")
        histogram[size] = count
    return histogram


def _compute_rank_offsets(partition_counts: DataFrame) -> DataFrame:
    """Compute per-partition offsets that convert ``place`` to a global rank within each size.

    Returns one row per partition, with a ``shifts`` array indexed by size. This is small enough to
    broadcast even for thousands of partitions, which avoids shuffling the pieces. Sizes missing
    from a partition are never looked up and are backfilled with the next size's offset.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - F.col("count")
    size_gap = F.col("size") - F.lag("size", 1, -1).over(
        Window.partitionBy("lane").orderBy("size")
    )
    offset_runs = F.sort_array(F.collect_list(F.struct("size", "run")))["run"]
    return (
        partition_counts.withColumn("shift", preceding_count - F.col("first_place"))
        .withColumn("run", F.array_repeat("shift", size_gap.cast("int")))
        .groupBy("lane")
        .agg(F.flatten(offset_runs).alias("shifts"))
    )
