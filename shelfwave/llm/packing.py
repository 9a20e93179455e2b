"""Pack documents into fixed-capacity token sequences using harmonic bin packing.

A piece belongs to size class ``k`` if ``k`` pieces of its length fit in a sequence but ``k + 1``
do not. Each sequence of that class holds exactly ``k`` pieces (Lee and Lee, "A Simple On-Line
Bin-Packing Algorithm", 1985). A piece's index within its class therefore determines its sequence,
so workers can fill sequences without coordination.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_arrays,
    rpad,
    sort_array,
    struct,
    when,
)

from shelfwave.llm.batches import Columns, map_batches, slice_text_batches
from shelfwave.llm.grouping import with_exclusive_prefix_sum
from shelfwave.llm.staging import stage
from shelfwave.llm.tokens import TextEncoder
from shelfwave.shipping import ship

SEQUENCE_CAPACITY = 2048

_ID_BYTES = 4
_MAX_VOCABULARY_BYTES = 128 * 2**20
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def compute_piece_lengths(n_tokens: int, capacity: int, max_waste: float) -> list[int]:
    """Split a token count into piece lengths that each waste at most ``max_waste`` of a slot.

    A remainder that would waste more is split at the slot size of the next size class, so the
    resulting piece fills that slot exactly.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        fills_slot = remainder >= (1 - max_waste) * (capacity // size_class)
        lengths.append(remainder if fills_slot else capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary_file: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    max_waste: float = 0.05,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces for ``pack_pieces``.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (token ids as
    little-endian 32-bit integers). With ``max_waste=1``, only documents longer than a sequence
    are split.

    Texts are never truncated; a null or empty text yields only ``end_id``. Every row is treated as
    a document, even if its id is null or duplicated. Empty input produces empty output, and extra
    columns are ignored.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    encoder = ship(TextEncoder(vocabulary), _MAX_VOCABULARY_BYTES)
    end_id_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = encoder.value.encode
        for batch in slice_text_batches(batches):
            pieces = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids += end_id_bytes
                start, n_tokens = 0, len(ids) // _ID_BYTES
                for length in compute_piece_lengths(n_tokens, capacity, max_waste):
                    piece_ids = ids[_ID_BYTES * start : _ID_BYTES * (start + length)]
                    pieces.append((doc_id, start, length, n_tokens, piece_ids))
                    start += length
            yield dict(
                zip(("doc_id", "start", "length", "doc_tokens", "ids"), zip(*pieces))
            )

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``length`` must be between 1 and ``capacity``. Both new columns are zero-based, have no gaps and
    overwrite existing columns of the same name. Other columns are passed through and used as
    tie-breakers, so the result is deterministic. The partially filled last bins of the size classes
    are merged with first-fit decreasing; there are fewer than ``2 * sqrt(capacity)`` of them.
    """
    pieces = pieces.drop("sequence_id", "offset")
    classified = stage(
        pieces.select(
            struct("*").alias("piece"), expr(f"{capacity} div length").alias("class")
        )
    )
    numbered = stage(
        with_exclusive_prefix_sum(classified, "class", ["piece"], lit(1), "number")
    )
    numbered = numbered.withColumn("bin", expr("number div class"))

    full_bin_counts = dict(
        numbered.groupBy("class").agg(expr("count(*) div class")).collect()
    )
    is_full = col("bin") < _lookup_by_size_class(full_bin_counts)
    partial_bins = numbered.where(~is_full).groupBy("class")
    partial_loads = dict(partial_bins.agg(F.sum("piece.length")).collect())
    first_sequence_ids, n_full = {}, 0
    for size_class in sorted(full_bin_counts):
        first_sequence_ids[size_class] = n_full
        n_full += full_bin_counts[size_class]

    sequence_id = when(
        is_full, _lookup_by_size_class(first_sequence_ids) + col("bin")
    ).otherwise(
        n_full + _lookup_by_size_class(_first_fit_decreasing(partial_loads, capacity))
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("class", "number")
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    packed = numbered.withColumn("sequence_id", sequence_id).withColumn(
        "offset", offset
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids`` padded to ``capacity``, ``doc_ids`` and piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "length")))
    ids = expr("listagg(ids) within group (order by `offset`)")
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return packed.groupBy("sequence_id").agg(
        rpad(ids, _ID_BYTES * capacity, padding).alias("ids"),
        sorted_pieces.getField("doc_id").alias("doc_ids"),
        sorted_pieces.getField("length").alias("lengths"),
    )


def _lookup_by_size_class(mapping: dict[int, int]) -> Column:
    keys, values = (
        lit(list(x)).cast("array<long>") for x in (mapping, mapping.values())
    )
    return map_from_arrays(keys, values)[col("class")]


def _first_fit_decreasing(loads: dict[int, int], capacity: int) -> dict[int, int]:
    """Assign each load, largest first, to the first bin it fits in. Return the bin index by key."""
    free_space: list[int] = []
    assignments = {}
    for key in sorted(loads, key=lambda key: (-loads[key], key)):
        assignments[key] = next(
            (i for i, free in enumerate(free_space) if free >= loads[key]),
            len(free_space),
        )
        if assignments[key] == len(free_space):
            free_space.append(capacity)
        free_space[assignments[key]] -= loads[key]
    return assignments
