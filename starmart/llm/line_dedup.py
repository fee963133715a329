"""Deduplication of repeated line sequences using content-defined chunking.

A rolling hash over the line hashes selects some windows of lines as anchors, and both ends of an
anchor become chunk boundaries. Selection depends only on the window's content, so a passage is
split the same way wherever it appears. Each chunk extends to the first boundary that gives it at
least ``min_lines`` lines. Chunks can therefore overlap, but no boundary depends on an earlier one.

Only hashes and positions are shuffled for the full set of chunks. Content is fetched only for
chunks whose hash occurs more than once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.exact_dedup import join_first_occurrences
from starmart.llm.expressions import (
    WORD_PATTERN,
    Digest,
    hash_128,
    indices,
    let,
    null_to_empty,
)
from starmart.llm.rows import (
    attach_item_lists,
    document_key,
    restore_columns,
    stash_columns,
)
from starmart.session import checkpoint


@dataclass(frozen=True)
class Chunking:
    """Content-defined chunking settings. Only lines containing a word are counted and hashed.

    The rolling hash covers ``window`` lines. A window of n bytes is an anchor with probability
    n / ``spacing_bytes``, so short lines are grouped into chunks and long ones are not. Larger
    spacing produces fewer chunks but leaves more duplicate text at the edges of a passage.

    A line with more than ``paragraph_words`` words is treated as an unwrapped paragraph and also
    forms its own chunk. If ``paragraph_words`` is None, every chunk has multiple lines.
    """

    window: int = 2
    spacing_bytes: int = 128
    min_lines: int = 2
    paragraph_words: int | None = 50

    def __post_init__(self) -> None:
        if not (
            1 <= self.window <= 64 and self.spacing_bytes >= 1 and self.min_lines >= 2
        ):
            raise ValueError(
                "Need a window of 1 to 64, a positive spacing and 2 or more lines"
            )
        if self.paragraph_words is not None and self.paragraph_words < 0:
            raise ValueError("A paragraph cannot have a negative number of words")

    def chunks(self, lines: Column) -> Column:
        """Return the chunks of an array of lines as (first_line, last_line, content)."""

        def build_spans(line_indices: Column) -> Column:
            content_lines = transform(line_indices, lambda i: lines[i])
            runs = let(let(content_lines, self._boundaries), self._runs)
            spans = transform(
                runs, lambda run: _span(line_indices[run[0]], line_indices[run[1] - 1])
            )
            paragraph_indices = F.filter(
                line_indices, lambda i: self._is_paragraph(lines[i])
            )
            return concat(spans, transform(paragraph_indices, lambda i: _span(i, i)))

        content_indices = F.filter(
            indices(size(lines)), lambda i: lines[i].rlike(WORD_PATTERN)
        )
        return _extract_span_contents(lines, let(content_indices, build_spans))

    def _boundaries(self, lines: Column) -> Column:
        """Return the sorted line offsets at which chunks start or end."""
        line_count = size(lines)

        def find_anchors(hashes: Column) -> Column:
            def is_anchor(start: Column) -> Column:
                window_bytes = sum(
                    octet_length(lines[start + i]) for i in range(self.window)
                )
                return (
                    pmod(self._rolling_hash(hashes, start), self.spacing_bytes)
                    < window_bytes
                )

            return F.filter(indices(line_count - self.window + 1), is_anchor)

        starts = let(transform(lines, lambda line: xxhash64(line)), find_anchors)
        anchor_bounds = flatten(
            transform(starts, lambda start: array(start, start + self.window))
        )
        # Add a boundary just before the end so that a chunk always covers the trailing lines.
        fixed_bounds = array(
            lit(0), greatest(line_count - self.min_lines, lit(0)), line_count
        )
        return sort_array(array_union(anchor_bounds, fixed_bounds))

    def _rolling_hash(self, hashes: Column, start: Column) -> Column:
        """Return the cyclic polynomial hash of the window of line hashes beginning at ``start``."""

        def rotate_hash(offset: int) -> Column:
            value = hashes[start + offset]
            return shiftleft(value, offset).bitwiseOR(
                shiftrightunsigned(value, 64 - offset)
            )

        return reduce(
            lambda a, b: a.bitwiseXOR(b), map(rotate_hash, range(self.window))
        )

    def _runs(self, boundaries: Column) -> Column:
        """Pair each boundary with the first boundary at least ``min_lines`` lines after it."""

        def build_run(start: Column, index: Column) -> Column:
            next_boundaries = F.slice(boundaries, index + 2, self.min_lines)
            ends = F.filter(next_boundaries, lambda end: end >= start + self.min_lines)
            return array(start, get(ends, 0))

        return F.filter(
            transform(boundaries, build_run), lambda pair: pair[1].isNotNull()
        )

    def _is_paragraph(self, line: Column) -> Column:
        if self.paragraph_words is None:
            return lit(False)
        return line.rlike(rf"^(?:\s*+\S++){{{self.paragraph_words + 1}}}")


def remove_duplicate_chunks(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunking: Chunking = Chunking(),
    keep_first: bool = True,
    digest: Digest = hash_128,
) -> DataFrame:
    """Remove chunks that are byte-for-byte duplicates of an earlier chunk in the corpus.

    Chunks are ordered by document id, then by position in the text. If ``keep_first`` is False, the
    first occurrence is removed too. Adds ``removed_lines`` (zero-based line indices, split on
    ``\\n``) and ``removed_chars``. An isolated duplicate line is kept unless it is a paragraph.
    Short lines before a passage's first anchor or after its last may also be kept.

    Null and empty texts are unchanged, fully duplicated texts become empty, and texts of any length
    are chunked in full. Null ids sort last. Rows with the same id and text get the same result:
    neither precedes the other, but each counts as an occurrence. Other ties on the id are broken by
    a hash of the text. Empty input gives empty output. Other columns pass through unless
    overwritten by an output column of the same name.
    """
    df = stash_columns(documents, id=id_column, text=text_column)
    df = df.withColumn("document", document_key())
    duplicates = _find_duplicate_chunk_candidates(
        df.select("document", "text"), chunking, digest
    ).filter("place != first_place" if keep_first else "copies > 1")
    removed_indices = explode(sequence("place.first_line", "last_line")).alias("gone")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(indices(size(lines)), "gone")
        return concat_ws("\n", transform(retained_indices, lambda i: lines[i]))

    cleaned_df = attach_item_lists(
        df, duplicates.select("place.document", removed_indices), "gone", item_bytes=4
    )
    cleaned_df = cleaned_df.withColumn(
        "cleaned",
        when(size("gone") > 0, let(_split_lines(), rebuild_text)).otherwise(
            col("text")
        ),
    )
    results = {
        text_column: col("cleaned"),
        "removed_lines": col("gone"),
        "removed_chars": (
            length(null_to_empty("text")) - length(null_to_empty("cleaned"))
        ).cast("long"),
    }
    return restore_columns(cleaned_df, documents, results)


def _find_duplicate_chunk_candidates(
    texts: DataFrame, chunking: Chunking, digest: Digest
) -> DataFrame:
    """Return (place, last_line, first_place, copies), the last two computed per distinct content."""

    def explode_and_hash(df: DataFrame, chunks: Column) -> DataFrame:
        return df.select("document", inline(chunks)).select(
            struct("document", "first_line").alias("place"),
            "last_line",
            "content",
            digest(col("content")).alias("digest"),
        )

    def fetch_content(candidates: DataFrame) -> DataFrame:
        span = _span(col("place.first_line"), col("last_line")).alias("spans")
        spans_df = attach_item_lists(
            texts, candidates.select("place.document", span), "spans", item_bytes=8
        )
        chunks = let(
            _split_lines(), lambda lines: _extract_span_contents(lines, col("spans"))
        )
        return explode_and_hash(spans_df.filter(size("spans") > 0), chunks)

    chunk_hashes = checkpoint(
        explode_and_hash(texts, let(_split_lines(), chunking.chunks)).drop("content")
    )
    return join_first_occurrences(chunk_hashes, "inner", fetch_content)


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _span(first_line: Column, last_line: Column) -> Column:
    return struct(first_line.alias("first_line"), last_line.alias("last_line"))


def _extract_span_contents(lines: Column, spans: Column) -> Column:
    def add_content(span: Column) -> Column:
        span_lines = F.slice(
            lines, span.first_line + 1, span.last_line - span.first_line + 1
        )
        return span.withField("content", concat_ws("\n", span_lines))

    return transform(spans, add_content)
