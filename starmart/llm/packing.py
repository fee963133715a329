"""Sequence packing: pair up large pieces, then place the rest using best-fit decreasing.

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram.
The histogram size is bounded by the capacity regardless of corpus size, and the packing is global
rather than per partition. Spark then ranks the pieces and joins them to the plan.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from starmart.errors import InputError
from starmart.llm.byte_bpe import resolve_tokenizer_path
from starmart.llm.rows import restore_columns, stash_columns
from starmart.llm.token_pieces import FileTokenizer, split_into_pieces
from starmart.operators.numbering import add_row_numbers
from starmart.session import SMALL_ARROW_BATCHES, checkpoint, defaulting


class PackingRun(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def pack_documents(
    documents: DataFrame,
    tokenizer: FileTokenizer | None = None,
    capacity: int = 2048,
    keep_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize, split and pack documents; see ``split_into_pieces`` and ``pack_pieces``.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset). Set ``keep_ids`` to also
    return the ``ids`` column, which ``assemble_sequences`` requires. The default tokenizer is
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or FileTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    column_kwargs = {"id_column": id_column, "text_column": text_column}
    pieces = split_into_pieces(documents, tokenizer, capacity, **column_kwargs)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    with defaulting(documents.sparkSession, SMALL_ARROW_BATCHES):
        return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and ``offset`` to (doc_id, piece, length) rows.

    Each sequence is filled contiguously from offset 0. Ties on length are broken by id and piece,
    null ids last, and duplicate rows get separate positions. Empty input returns no rows. Raises
    ``InputError`` if a length is null or outside 1 to ``capacity``. Other columns are carried
    through the ranking shuffle, and output columns overwrite any with the same name.
    """
    df = checkpoint(stash_columns(pieces, id="doc_id", piece="piece", length="length"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in PackingRun._fields)
    runs = pieces.sparkSession.createDataFrame(plan_runs(histogram, capacity), schema)
    ranked_df = add_row_numbers(df, [desc("length"), "id", "piece"], "rank", first=0)
    index = col("rank") - col("first_rank")
    assigned_df = ranked_df.join(broadcast(runs), "length").filter(
        index.between(0, col("pieces") - 1)
    )
    output_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": col("first_offset") + index % col("per_sequence") * col("length"),
    }
    return restore_columns(assigned_df, pieces, output_columns)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into (sequence_id, ids, doc_ids, offsets) rows."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Build a packing plan from piece counts per length. Pieces are ranked by descending length.

    Each length splits at most two sequence ranges, and a range's remaining capacity at least halves
    each time more pieces are added, so there are O(capacity * log(capacity)) runs.
    """
    lengths = sorted(histogram, reverse=True)
    remaining = dict(histogram)
    end_rank = {}
    total = 0
    for length in lengths:
        end_rank[length] = total = total + histogram[length]
    runs: list[PackingRun] = []
    open_ranges: list[_OpenSequenceRange] = []
    n_sequences = 0

    def assign_pieces(
        length: int, target: _OpenSequenceRange, per_sequence: int
    ) -> _OpenSequenceRange:
        count = per_sequence * target.sequences
        rank = end_rank[length] - remaining[length]
        runs.append(
            PackingRun(
                length,
                rank,
                count,
                target.first_sequence,
                per_sequence,
                capacity - target.room,
            )
        )
        remaining[length] -= count
        return target._replace(room=target.room - per_sequence * length)

    # At most two pieces over capacity / 3 fit together: pair the longest with its best fit.
    large_lengths = [length for length in reversed(lengths) if 3 * length > capacity]
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths[: bisect_left(large_lengths, capacity - longest + 1)]
        paired_length = next(
            (n for n in reversed(candidates) if remaining[n] > (n == longest)), None
        )
        pair = [longest] if paired_length is None else [longest, paired_length]
        new_range = _OpenSequenceRange(
            capacity, n_sequences, min(remaining[n] // pair.count(n) for n in pair)
        )
        n_sequences += new_range.sequences
        for length in pair:
            new_range = assign_pieces(length, new_range, 1)
            if not remaining[length]:
                large_lengths.remove(length)
        insort(open_ranges, new_range)

    # Place the remaining pieces using best-fit decreasing.
    for length in lengths:
        while remaining[length]:
            index = bisect_left(open_ranges, (length,))
            is_new = index == len(open_ranges)
            best_fit = (
                _OpenSequenceRange(capacity, n_sequences, remaining[length])
                if is_new
                else open_ranges.pop(index)
            )
            per_sequence = min(best_fit.room // length, remaining[length])
            n_used = min(best_fit.sequences, remaining[length] // per_sequence)
            insort(
                open_ranges,
                assign_pieces(
                    length, best_fit._replace(sequences=n_used), per_sequence
                ),
            )
            if is_new:
                n_sequences += n_used
            elif n_used < best_fit.sequences:
                n_unused = best_fit.sequences - n_used
                insort(
                    open_ranges,
                    _OpenSequenceRange(
                        best_fit.room, best_fit.first_sequence + n_used, n_unused
                    ),
                )
    return runs
