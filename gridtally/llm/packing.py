"""Pack pieces into training sequences using minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so combinations are chosen from a histogram of lengths. The histogram has
at most ``capacity`` rows regardless of corpus size, which allows the whole corpus to be packed globally. A distributed
sort then assigns each piece a row number that determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.ordering import add_row_numbers
from gridtally.session import materialize

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def find_fullest_combination(
    length_counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the piece count per length that best fills ``capacity``. ``length_counts`` must be ordered longest first.

    Solves bounded subset sum with a bitset, where bit ``s`` means that the sum ``s`` is reachable. Lengths are added
    longest first, in chunks of 1, 2, 4, ... pieces, until an exact fit exists. This saves short pieces for the gaps
    that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    chunks = []
    for length, count in length_counts.items():
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining:
            chunks.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & capacity_mask
            remaining -= chunk_size
            chunk_size = min(2 * chunk_size, remaining)
        if reachable >> capacity:
            break
    combination = Counter()
    target_sum = reachable.bit_length() - 1
    for length, chunk_size, prev_reachable in reversed(chunks):
        if not prev_reachable >> target_sum & 1:
            combination[length] += chunk_size
            target_sum -= length * chunk_size
    return combination


def minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield combinations of lengths, each with the number of bins that use it, until all pieces are packed.

    Each bin takes the longest remaining piece, and :func:`find_fullest_combination` fills the remaining capacity. That
    combination stays optimal while enough pieces remain, so all its bins are emitted in one step. Each step leaves
    some length with under half its pieces, and fewer than fit in a bin, so there are at most
    ``capacity * (2 + log2(capacity))`` steps.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        combination = find_fullest_combination(remaining, capacity - max_length)
        remaining[max_length] += 1
        combination[max_length] += 1
        num_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield combination, num_bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces contiguously into sequences of ``capacity`` tokens, adding a 0-based ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``. Pieces of equal length are assigned in id order, so the
    result does not depend on partitioning. Duplicate rows are packed separately. Both new columns are null if the
    length is null, below 1 or above the capacity. Empty input returns an empty result. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, and all other columns are preserved.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    df = materialize(
        pieces.drop("sequence_id", "offset").select(
            length.alias("length"), F.struct("*").alias("row")
        )
    )
    length_counts = dict(
        df.filter(F.isnotnull("length")).groupBy("length").count().collect()
    )
    slots = pieces.sparkSession.createDataFrame(
        _allocate_slots(length_counts, capacity)
    )

    numbered = add_row_numbers(
        df,
        [F.asc_nulls_last("length"), F.col("row.doc_id"), F.col("row.piece")],
        "number",
    )
    index_in_slot = numbered["number"] - slots["first_number"]
    join_condition = (
        (numbered["length"] == slots["length"])
        & (index_in_slot >= 0)
        & (index_in_slot < slots["pieces"])
    )
    return numbered.join(F.broadcast(slots), join_condition, "left").select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", index_in_slot, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + index_in_slot % F.col("per_sequence") * slots["length"]
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` in offset order per ``sequence_id``, listing the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _allocate_slots(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Return one row per combination and length, with its range of piece numbers and first sequence and offset."""
    next_number, number = {}, 1
    for length in sorted(length_counts):
        next_number[length] = number
        number += length_counts[length]

    slots, sequence_id = [], 0
    for combination, num_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            slots.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            next_number[length],
                            num_bins * count,
                            count,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_number[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins
    return pa.Table.from_pylist(
        slots, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
