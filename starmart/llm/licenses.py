"""Licence detection using the Dice coefficient between passage and template word bigrams.

A passage is any span of consecutive sentences, where a line break also ends a sentence. This
detects licence files, concatenated licences, headers and notices anywhere in a document. A
multi-sentence template needs no surrounding punctuation, because its first and last bigrams can
also act as passage boundaries. The scan uses only built-in functions and requires no shuffle.
"""

import json
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    overlay,
    repeat,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from starmart.llm.expressions import (
    indices,
    let,
    extract_matches,
    null_to_empty,
    prefix_sums,
)
from starmart.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, Template
from starmart.llm.rows import restore_columns, stash_columns

# Templates are embedded in the query plan. This many bigrams take tens of megabytes.
MAX_TEMPLATE_BIGRAMS = 2_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END = r"[.!?|] |\n"
_TEMPLATE_WORD = re.compile(r"[^\W_]+")
_TEMPLATES_SCHEMA = (
    "array<struct<license string, size int, buckets array<array<string>>,"
    " opening string, closing string, words int>>"
)
_SPANS_SCHEMA = "array<struct<rank bigint, misfit int, length int, start int>>"


def scan_licenses(
    documents: DataFrame,
    text_column: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    threshold_percent: int = 85,
) -> DataFrame:
    """Add ``license_matches``, plus the ``license`` and ``dice`` of the top match.

    Each match is (first_line, last_line, license, dice, shared): a passage's zero-based line range
    (split on ``\\n``), its most similar template at or above the threshold, and their shared bigram
    count. The top match has the most shared bigrams. When passages overlap, the one that exceeds
    the threshold by the most bigrams is kept, with ties going to the one closest to its template's
    length. A text that matches as a whole and contains no other licence yields a single match,
    which includes any "All rights reserved" notice. Scores ignore case, punctuation, line breaks
    and the "licence"/"license" spelling.

    Null or empty text yields no matches and a null licence. Texts are never truncated. Remaining
    ties go to the first template and the earlier passage. Rows are processed independently, so
    duplicate rows get identical results and empty input gives empty output. Other columns pass
    through unless overwritten by an output column of the same name.
    """
    matcher = _TemplateMatcher(templates, threshold_percent)
    text = replace(lower(null_to_empty("text")), lit("licence"), lit("license"))
    df = stash_columns(documents, text=text_column)
    df = df.withColumn("bigrams", let(extract_matches(text, _WORD_PATTERN), _bigrams))
    df = df.withColumn("matches", matcher.matches(text, "bigrams"))
    best = _first_max_by(col("matches"), "shared")
    results = {
        "license": best.license,
        "dice": best.dice,
        "license_matches": col("matches"),
    }
    return restore_columns(df, documents, results)


class _TemplateMatcher:
    """Builds the expressions that compare passages with a fixed list of templates.

    A span identifies a passage by its ``start`` and ``length`` in words. A bigram's position is
    that of its first word. A document's ``lines`` and ``sentences`` arrays map each word to its
    line and sentence index.
    """

    def __init__(self, templates: Sequence[Template], threshold_percent: int) -> None:
        if not 0 < threshold_percent <= 100:
            raise ValueError("Need a threshold of 1 to 100 percent")
        self.percent = threshold_percent
        entries = [_build_template_entry(template) for template in templates]
        if sum(entry["size"] for entry in entries) > MAX_TEMPLATE_BIGRAMS:
            raise ValueError(
                f"The templates have more than {MAX_TEMPLATE_BIGRAMS} bigrams"
            )
        self.templates = from_json(lit(json.dumps(entries)), _TEMPLATES_SCHEMA)
        vocabulary = {
            bigram
            for entry in entries
            for bucket in entry["buckets"]
            for bigram in bucket
        }
        # Use SQL because ``isin`` makes one JVM call per value. Bigrams never contain quotes.
        self.known = ", ".join(f"'{bigram}'" for bigram in sorted(vocabulary)) or "NULL"

    def matches(self, text: Column, bigram_column: str) -> Column:
        """Return a text's licence matches in document order."""

        def find_matches(templates: Column) -> Column:
            sentence_lengths = _count_words_per_part(text, _SENTENCE_END)
            document = _struct(
                bigrams=col(bigram_column),
                links=let(col(bigram_column), _link_bigram_occurrences),
                lines=_word_part_indices(_count_words_per_part(text, "\n")),
                sentences=_word_part_indices(sentence_lengths),
                sentence_ends=prefix_sums(sentence_lengths),
            )
            passage_matches = let(
                document, lambda doc: self._match_passages(doc, templates)
            )
            return when(F.size(templates) > 0, passage_matches).otherwise(array())

        known_bigrams = expr(
            f"filter({bigram_column}, bigram -> bigram IN ({self.known}))"
        )
        return let(
            let(array_distinct(known_bigrams), self._hopeful_templates), find_matches
        )

    def _hopeful_templates(self, known_bigrams: Column) -> Column:
        """Return candidate templates that would match if all shared bigrams formed one passage."""

        def is_candidate(template: Column) -> Column:
            def can_match(shared: Column) -> Column:
                return (shared > 0) & (
                    self._margin(shared, shared + template.size) >= 0
                )

            return can_match(F.size(known_bigrams)) & let(
                _count_shared_bigrams(template, known_bigrams), can_match
            )

        return F.filter(self.templates, is_candidate)

    def _match_passages(self, document: Column, templates: Column) -> Column:
        """Return the best non-overlapping matches, or one match if the text is a single licence."""

        def select_matches(candidates: Column) -> Column:
            def is_covered(part: Column) -> Column:
                return (part.license == candidates.whole.license) | (
                    part.license == RIGHTS_RESERVED
                )

            is_single_license = candidates.whole.isNotNull() & forall(
                candidates.parts, is_covered
            )
            return when(is_single_license, array(candidates.whole)).otherwise(
                candidates.parts
            )

        def match_span(span: Column) -> Column:
            return self._best_match(document, span, templates)

        spans = flatten(
            transform(templates, lambda template: self._spans(document, template))
        )
        full_match = let(
            _struct(start=lit(0), length=F.size(document.lines)), match_span
        )
        disjoint_spans = let(
            spans,
            lambda bound: _remove_overlapping_spans(bound, F.size(document.lines)),
        )
        return let(
            _struct(whole=full_match, parts=transform(disjoint_spans, match_span)),
            select_matches,
        )

    def _spans(self, document: Column, template: Column) -> Column:
        """Return spans matching a template. A span may be pruned if a subspan scores as well."""

        def find_spans(segments: Column, word_to_segment: Column) -> Column:
            def find_spans_from(segment: Column, index: Column) -> Column:
                # Once every shared bigram in the first segment has recurred, a span can at best tie
                # with the same span minus that segment. At twice the template's length or more, it
                # loses that tie.
                links = F.slice(
                    document.links, segment.start + 1, segment.end - segment.start
                )
                max_next_pos = array_max(
                    F.filter(
                        links, lambda link: _contains_bigram(template, link.bigram)
                    ).next
                )

                def extend_to_limit(pos: Column) -> Column:
                    word_limit = greatest(pos + 1, segment.start + 2 * template.words)
                    stop = coalesce(get(word_to_segment, word_limit), F.size(segments))
                    search_window = F.slice(segments, index + 1, stop - index)
                    spans = self._grow(segment.start, search_window, template)
                    return when(pos.isNotNull(), spans).otherwise(array())

                return let(max_next_pos, extend_to_limit)

            return flatten(transform(segments, find_spans_from))

        def index_and_search(segments: Column) -> Column:
            lengths = transform(segments, lambda segment: segment.end - segment.start)
            return let(
                _word_part_indices(lengths),
                lambda word_to_segment: find_spans(segments, word_to_segment),
            )

        return let(_split_into_segments(document, template), index_and_search)

    def _grow(self, start: Column, segments: Column, template: Column) -> Column:
        """Extend a span one segment at a time, collecting spans that may outrank their prefixes."""

        def compute_margin(shared: Column, unshared: Column) -> Column:
            return self._margin(shared, shared + unshared + template.size)

        def count_new_bigrams(links: Column) -> Column:
            return F.size(
                F.filter(
                    links, lambda link: (link.previous < start) & (link.at >= start)
                )
            )

        def collect_spans(state: Column) -> Column:
            margin = compute_margin(state.shared, state.unshared)
            length = state.end - start
            length_diff = F.abs(length - template.words)
            span = _struct(rank=-margin, misfit=length_diff, length=length, start=start)
            is_candidate = (margin > state.best) | (margin == state.best) & (
                length_diff < template.words
            )
            updated_spans = concat(state.spans, array(span))
            return when((margin >= 0) & is_candidate, updated_spans).otherwise(
                state.spans
            )

        def extend_span(state: Column, segment: Column) -> Column:
            next_state = _struct(
                end=segment.end,
                shared=state.shared + count_new_bigrams(segment.shared),
                unshared=state.unshared + count_new_bigrams(segment.unshared),
                best=greatest(state.best, compute_margin(state.shared, state.unshared)),
                spans=collect_spans(state),
            )
            can_improve = compute_margin(template.size, state.unshared) >= state.best
            return when(can_improve, next_state).otherwise(state)

        zero = lit(0)
        no_match = lit(-1).cast("long")
        no_spans = array().cast(_SPANS_SCHEMA)
        initial_state = _struct(
            end=start, shared=zero, unshared=zero, best=no_match, spans=no_spans
        )
        return aggregate(segments, initial_state, extend_span, collect_spans)

    def _best_match(self, document: Column, span: Column, templates: Column) -> Column:
        """Return the best match for a span, or null if no template reaches the threshold."""

        def match_bigrams(bigrams: Column) -> Column:
            size = F.size(bigrams)

            def has_compatible_size(template: Column) -> Column:
                return (
                    self._margin(least(size, template.size), size + template.size) >= 0
                )

            def score_template(template: Column) -> Column:
                total_size = size + template.size

                def build_match(shared: Column) -> Column:
                    match = _struct(
                        first_line=document.lines[span.start],
                        last_line=document.lines[span.start + span.length - 1],
                        license=template.license,
                        dice=2 * shared / total_size,
                        shared=shared,
                    )
                    return when(self._margin(shared, total_size) >= 0, match)

                return let(_count_shared_bigrams(template, bigrams), build_match)

            scored = transform(F.filter(templates, has_compatible_size), score_template)
            return let(scored, lambda matches: _first_max_by(matches, "dice"))

        bigrams = F.slice(document.bigrams, span.start + 1, span.length - 1)
        return let(array_distinct(bigrams), match_bigrams)

    def _margin(self, shared: Column, total_size: Column) -> Column:
        """Return the shared bigram count in excess of the threshold, scaled by 200."""
        return 200 * shared.cast("long") - self.percent * total_size.cast("long")


def _build_template_entry(template: Template) -> dict:
    """Store a template's bigrams in hash buckets, because Spark map lookups are linear scans."""
    text = template.text.lower().replace("licence", "license")
    words = _TEMPLATE_WORD.findall(text)
    bigrams = list(map(" ".join, zip(words, words[1:])))
    distinct = sorted(set(bigrams))
    buckets = [[] for _ in range(len(distinct) // 2 + 1)]
    for bigram in distinct:
        buckets[zlib.crc32(bigram.encode()) % len(buckets)].append(bigram)
    entry = dict(
        license=template.license, words=len(words), size=len(distinct), buckets=buckets
    )
    # Single-sentence notices get no boundary bigrams: surrounding words may change their meaning.
    if bigrams and re.search(_SENTENCE_END, text.strip()):
        entry.update(opening=bigrams[0], closing=bigrams[-1])
    return entry


def _contains_bigram(template: Column, bigram: Column) -> Column:
    bucket = (crc32(bigram.cast("binary")) % F.size(template.buckets)).cast("int")
    return array_contains(template.buckets[bucket], bigram)


def _count_shared_bigrams(template: Column, bigrams: Column) -> Column:
    return F.size(F.filter(bigrams, lambda bigram: _contains_bigram(template, bigram)))


def _link_bigram_occurrences(bigrams: Column) -> Column:
    """Add each bigram's ``previous`` and ``next`` occurrence, or an out-of-range index if none."""

    def link_neighbours(ordered: Column) -> Column:
        def build_link(current: Column, index: Column) -> Column:
            def get_neighbour_pos(offset: int, default: Column) -> Column:
                neighbour = get(ordered, index + offset)
                return when(neighbour.bigram == current.bigram, neighbour.at).otherwise(
                    default
                )

            prev_pos = get_neighbour_pos(-1, lit(-1))
            next_pos = get_neighbour_pos(1, F.size(ordered))
            return _struct(
                at=current.at, bigram=current.bigram, previous=prev_pos, next=next_pos
            )

        return sort_array(transform(ordered, build_link))

    occurrences = transform(bigrams, lambda bigram, pos: _struct(bigram=bigram, at=pos))
    return let(sort_array(occurrences), link_neighbours)


def _split_into_segments(document: Column, template: Column) -> Column:
    """Split a text at every possible span boundary. A bigram belongs to the segment it ends in."""

    def build_segments(boundaries: Column) -> Column:
        def build_segment(index: Column) -> Column:
            start = boundaries[index]
            end = boundaries[index + 1]
            slice_start = greatest(start, lit(1))
            links = F.slice(document.links, slice_start, end - slice_start)
            shared = F.filter(
                links, lambda link: _contains_bigram(template, link.bigram)
            )
            unshared = F.filter(
                links, lambda link: ~_contains_bigram(template, link.bigram)
            )
            return _struct(start=start, end=end, shared=shared, unshared=unshared)

        return transform(indices(F.size(boundaries) - 1), build_segment)

    boundaries = concat(
        array(lit(0)),
        document.sentence_ends,
        _find_match_boundaries(document, template),
    )
    return let(sort_array(array_distinct(boundaries)), build_segments)


def _find_match_boundaries(document: Column, template: Column) -> Column:
    """Return the positions where a template's first or last bigram delimits a likely match.

    A likely match either spans multiple sentences, like the template, or contains only template
    bigrams. All other sentences are scored without being split.
    """

    def find_positions(bigram: Column, offset: int) -> Column:
        occurrences = F.filter(document.links, lambda link: link.bigram == bigram)
        return transform(occurrences, lambda link: link.at + offset)

    def is_match_start(start: Column) -> Column:
        first = greatest(start, lit(0))
        last = least(start + template.words, F.size(document.sentences)) - 1
        bigrams = F.slice(document.bigrams, first + 1, last - first)
        is_verbatim = forall(bigrams, lambda bigram: _contains_bigram(template, bigram))
        return (document.sentences[first] != document.sentences[last]) | is_verbatim

    starts = F.filter(find_positions(template.opening, 0), is_match_start)
    ends = F.filter(
        find_positions(template.closing, 2),
        lambda end: is_match_start(end - template.words),
    )
    return concat(starts, ends)


def _remove_overlapping_spans(spans: Column, words: Column) -> Column:
    """Greedily select non-overlapping spans, best first, and return them in document order.

    Selected spans are marked in a mask with one byte per word, which avoids pairwise comparisons.
    """

    def build_empty_mask(length: Column) -> Column:
        return repeat(lit(" "), length).cast("binary")

    def build_marker(span: Column) -> Column:
        fill = repeat(lit("-"), span.length - 2)
        return concat(lit("["), fill, lit("]")).cast("binary")

    def slice_mask(mask: Column, span: Column) -> Column:
        return substring(mask, span.start + 1, span.length)

    def mark_if_free(mask: Column, span: Column) -> Column:
        updated_mask = overlay(mask, build_marker(span), span.start + 1)
        return when(
            slice_mask(mask, span) == build_empty_mask(span.length), updated_mask
        ).otherwise(mask)

    def get_selected_spans(mask: Column) -> Column:
        selected = F.filter(
            spans, lambda span: slice_mask(mask, span) == build_marker(span)
        )
        ranges = transform(
            selected, lambda span: _struct(start=span.start, length=span.length)
        )
        return let(sort_array(ranges), _deduplicate_sorted)

    return aggregate(
        sort_array(spans), build_empty_mask(words), mark_if_free, get_selected_spans
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(ordered, lambda item, i: ~item.eqNullSafe(get(ordered, i - 1)))


def _first_max_by(matches: Column, field: str) -> Column:
    return get(matches, array_position(matches[field], array_max(matches[field])) - 1)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _count_words_per_part(text: Column, separator: str) -> Column:
    return transform(
        split(text, separator),
        lambda part: F.size(extract_matches(part, _WORD_PATTERN)),
    )


def _word_part_indices(lengths: Column) -> Column:
    return flatten(
        transform(lengths, lambda length, index: array_repeat(index, length))
    )


def _bigrams(words: Column) -> Column:
    def build_bigram(pos: Column) -> Column:
        return concat_ws(" ", words[pos], words[pos + 1])

    return transform(indices(F.size(words) - 1), build_bigram)
