"""Best-fit packing of tokenized documents into sequences using the minimum bin slack heuristic.

The packing plan depends only on the histogram of piece lengths, which has at most ``capacity`` entries regardless of
corpus size. A single global plan therefore covers the whole corpus and avoids leaving underfilled sequences in every
partition. Pieces are then assigned to sequences by joining them to the plan.
"""

from __future__ import annotations

import math
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from json import dumps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import unique_column_name
from marketspark.llm.numbering import with_group_row_number
from marketspark.llm.tokens import ID_BYTES, broadcast_encoder
from marketspark.llm.workers import map_texts
from marketspark.session import materialize

CAPACITY = 4096
END_ID = 1

_MAX_PIECES_PER_SLICE = 1024
_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text produces one piece containing only ``end_id``. Duplicate
    rows and null ids are processed like any other row. Other columns are dropped.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    end_token = struct.pack("<I", end_id)
    bytes_per_piece = capacity * ID_BYTES

    def encode_pieces(text: bytes) -> list[bytes]:
        ids = encoder.value.encode(text) + end_token
        return [
            ids[start : start + bytes_per_piece]
            for start in range(0, len(ids), bytes_per_piece)
        ]

    tokenized = documents.select(
        "doc_id", map_texts(documents, encode_pieces, "ARRAY<BINARY>").alias("pieces")
    )
    return tokenized.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both 0-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    overwritten. Duplicate rows are assigned distinct positions, and empty input returns no rows.
    """
    pieces = materialize(pieces)
    histogram = dict(
        pieces.groupBy("length").count().orderBy("length").limit(capacity + 1).collect()
    )
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold 1 to {capacity} tokens")

    rank_col = unique_column_name(pieces, "rank")
    run_col = unique_column_name(pieces, "run")
    ranked = with_group_row_number(
        pieces,
        "length",
        ["doc_id", "piece"],
        rank_col,
        _slice_count(histogram, capacity),
    )
    plan = pa.Table.from_pylist(
        list(_plan_rank_assignments(histogram, capacity)),
        pa.schema(dict.fromkeys(_RUN_FIELDS, pa.int64())),
    )
    runs = pieces.sparkSession.createDataFrame(plan).select(
        F.struct("*").alias(run_col)
    )

    index_in_run = F.col(rank_col) - F.col(f"{run_col}.first_rank")
    join_condition = (
        (F.col("length") == F.col(f"{run_col}.length"))
        & (index_in_run >= 0)
        & (F.col(rank_col) < F.col(f"{run_col}.end_rank"))
    )
    per_sequence = F.col(f"{run_col}.per_sequence")
    placement = {
        "sequence_id": F.col(f"{run_col}.first_sequence")
        + F.call_function("div", index_in_run, per_sequence),
        "offset": F.col(f"{run_col}.first_offset")
        + index_in_run % per_sequence * F.col("length"),
    }
    return (
        ranked.join(F.broadcast(runs), join_condition)
        .withColumns(placement)
        .drop(rank_col, run_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, sequence count) pairs that together cover the histogram.

    Each sequence starts with the longest remaining piece, which is the hardest to place, and fills the remaining space
    with the best-fitting combination. That combination stays optimal while its pieces are available, so it is repeated
    as often as possible. This at least halves the count of one length, which bounds the plan size by ``capacity`` times
    the bit length of the counts.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = find_best_fit_combination(remaining, capacity - longest)
        remaining[longest] += 1
        combination[longest] += 1

        n_sequences = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= copies * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield combination, n_sequences


def find_best_fit_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the count to use of each available length to maximise the total without exceeding ``capacity``.

    Solves bounded subset sum with a bitset: bit ``s`` of ``reachable`` is set if some subset of the pieces seen so far
    sums to ``s``. Lengths are tried in the given order and the search stops at an exact fit, so passing the longest
    first saves short pieces for later sequences.
    """
    reachable = 1
    capacity_mask = (1 << capacity + 1) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        # Binary decomposition: groups of 1, 2, 4, ... copies can be combined to form any count.
        count = min(count, capacity // length)
        group_size = 1
        while count:
            copies = min(group_size, count)
            steps.append((reachable, length, copies))
            reachable |= (reachable << length * copies) & capacity_mask
            count, group_size = count - copies, 2 * group_size
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    combination = Counter()
    for prev_reachable, length, copies in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += copies
            total -= length * copies
    return combination


def _slice_count(histogram: Mapping[int, int], capacity: int) -> Column:
    """Return the slice count for numbering pieces of each row's length. More frequent lengths get more slices."""
    counts = (histogram.get(length, 1) for length in range(capacity + 1))
    slice_counts = [
        max(math.isqrt(count), count // _MAX_PIECES_PER_SLICE) for count in counts
    ]
    return F.coalesce(
        F.get(
            F.from_json(F.lit(dumps(slice_counts)), "ARRAY<BIGINT>"),
            F.col("length").cast("int"),
        ),
        F.lit(1),
    )


def _plan_rank_assignments(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield one run per length in each combination, mapping a range of that length's piece ranks to sequences."""
    assigned, first_sequence = Counter(), 0
    for combination, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            first_rank = assigned[length]
            assigned[length] += copies * n_sequences
            yield dict(
                zip(
                    _RUN_FIELDS,
                    (
                        length,
                        first_rank,
                        assigned[length],
                        copies,
                        first_sequence,
                        offset,
                    ),
                )
            )
            offset += length * copies
        first_sequence += n_sequences
