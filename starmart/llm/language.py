"""Language identification with support for mixed-language documents.

Each word's script determines its candidate languages. Naive Bayes over character n-grams scores
the word for each candidate, and Viterbi decoding finds the highest-scoring label sequence, with a
penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.errors import InputError
from starmart.llm.rows import select_as
from starmart.llm.scripts import NGRAM_BUCKETS, NGRAM_ORDERS, NUM_SCRIPTS, WordBatch
from starmart.llm.tasks import (
    Batches,
    decode_utf8,
    map_batches,
    map_values,
    slice_batches,
    encode_utf8,
)

UNDETERMINED = "und"

# Minimum fraction of a language's words in a script for it to be a candidate for that script.
_SCRIPT_SHARE = 0.01
# Interpolation weight of the distribution pooled across languages, used to smooth unseen n-grams.
_POOLED_SHARE = 0.01
# Cap on one word's evidence against a candidate, so a proper name cannot force a language switch.
_WORD_EVIDENCE = 5.0

# Text size limit per Viterbi batch, in bytes, before dividing by the number of languages.
_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log weights: document priors, n-gram weights and script masks (0 or -inf)."""

    languages: list[str]
    priors: np.ndarray
    gram_weights: np.ndarray
    script_weights: np.ndarray

    def score(self, words: WordBatch) -> np.ndarray:
        """Return a (language, word) score matrix, normalised so each word's top score is 0."""
        scores = self.script_weights.take(words.script, axis=1)
        for chunk, ngrams in words.grams():
            word_offsets = np.cumsum(words.length[chunk]) - words.length[chunk]
            for lang_idx in np.flatnonzero(np.isfinite(scores[:, chunk]).any(axis=1)):
                letter_scores = self.gram_weights[lang_idx].take(ngrams).sum(axis=0)
                scores[lang_idx, chunk] += np.add.reduceat(letter_scores, word_offsets)
        scores -= scores.max(axis=0)
        return np.maximum(
            scores, -_WORD_EVIDENCE, out=scores, where=np.isfinite(scores)
        )


def train_language_model(
    labelled_df: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    max_languages: int = 256,
) -> LanguageModel:
    """Train a language identification model from n-gram and script counts over the full texts.

    Tasks emit only aggregated counts, and the model uses about 0.5 MB per language regardless of
    corpus size. Raises ``InputError`` if there are more than ``max_languages`` distinct labels.
    Rows with a null label or no letters are ignored, duplicate rows are counted each time, and
    empty input produces an empty model.
    """
    df = select_as(labelled_df, label=label_column, text=text_column).filter(
        "label IS NOT NULL"
    )
    df = df.select(col("label").cast("string"), encode_utf8("text").alias("text"))
    labels = sorted(
        label for (label,) in df.select("label").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise InputError(f"There are more than {max_languages} languages")
    shape = (len(labels), NGRAM_BUCKETS + NUM_SCRIPTS + 1)

    def count_features(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        ngram_counts, script_counts, doc_counts = np.split(
            counts, [NGRAM_BUCKETS, -1], axis=1
        )
        for batch in slice_batches(batches):
            batch_labels = np.array(batch["label"].to_pylist(), object)
            for label in set(batch_labels):
                words = WordBatch(
                    decode_utf8(batch["text"].filter(batch_labels == label))
                )
                lang_idx = labels.index(label)
                for _, buckets in words.grams():
                    ngram_counts[lang_idx] += np.bincount(
                        buckets.ravel(), minlength=NGRAM_BUCKETS
                    )
                script_counts[lang_idx] += np.bincount(
                    words.script, minlength=NUM_SCRIPTS
                )
                doc_counts[lang_idx] += np.count_nonzero(words.counts)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "seen": counts.ravel()[nonzero_idx]}
        )

    totals = (
        map_batches(df, count_features, "cell long, seen long")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    has_docs = counts[:, -1] > 0
    return _estimate_model(
        [label for label, keep in zip(labels, has_docs) if keep], counts[has_docs]
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Predict each document's language from its text and return (doc_id, lang_pred, score, spans).

    ``spans`` lists (start, end, lang) as half-open code point ranges covering each span's first
    through last letter. ``lang_pred`` is the language with the most letters, with ties broken by
    name. ``score`` is that language's fraction of the letters multiplied by its posterior
    probability given the words assigned to it.

    Null text and text with no letters are labelled ``und`` with score 0, as is all text if the
    model is empty. For an unknown script, every language is a candidate. Text is never truncated.
    Null IDs and duplicate rows are preserved, empty input returns no rows, and other columns are
    dropped.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(model)
    return map_values(
        select_as(documents, doc_id=id_column, text=text_column).withColumn(
            "text", encode_utf8("text")
        ),
        lambda texts: _label_texts(texts, broadcast.value, switch_penalty),
        "lang_pred string, score double, spans array<struct<start int, end int, lang string>>",
        limit=_BATCH_BYTES // max(len(model.languages), 4),
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Run batched Viterbi decoding and return the best-path state for each column of ``scores``.

    The columns are concatenated sequences of the given ``lengths``. Sequences are sorted longest
    first and decoded in lockstep, so the number of steps equals the maximum sequence length.
    """
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = np.cumsum(batch_sizes) - batch_sizes
    step_idx = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    packed_idx = step_offsets[step_idx] + np.repeat(np.argsort(order), lengths)
    trellis = np.empty(scores.shape, scores.dtype)
    trellis[:, packed_idx] = scores
    steps = list(zip(step_offsets.tolist(), batch_sizes.tolist()))

    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, size in steps:
        step_scores = trellis[:, start : start + size]
        step_scores += np.maximum(prev_scores[:, :size], -penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    # Backtrack: keep the same state unless switching from the top-scoring state scores higher.
    states = trellis.argmax(axis=0)
    next_states = np.empty(0, np.intp)
    columns = np.arange(len(packed_idx))
    for start, size in reversed(steps):
        active = slice(start, start + len(next_states))
        np.copyto(
            states[active],
            next_states,
            where=trellis[next_states, columns[active]] >= -penalty,
        )
        next_states = states[start : start + size]
    return states[packed_idx]


def _estimate_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    ngram_counts, script_counts, doc_counts = np.split(
        counts, [NGRAM_BUCKETS, -1], axis=1
    )
    probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    pooled = probs.sum(axis=0) / max(len(languages), 1) + 1 / NGRAM_BUCKETS
    # The n-grams at each letter overlap, so scale them to count as a single observation.
    gram_weights = (
        np.log((1 - _POOLED_SHARE) * probs / pooled + _POOLED_SHARE) / NGRAM_ORDERS
    )
    uses_script = script_counts >= _SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    script_weights = np.where(
        uses_script | ~uses_script.any(axis=0), 0, -np.inf
    ).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), gram_weights, script_weights
    )


def _label_texts(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Iterator[tuple]:
    if not model.languages:
        yield from [(UNDETERMINED, 0.0, [])] * len(texts)
        return
    words = WordBatch(decode_utf8(texts))
    scores = model.score(words)
    word_counts = words.counts
    starts = words.start
    lengths = words.length
    doc_offsets = np.cumsum(word_counts) - word_counts
    scores[:, doc_offsets[word_counts > 0]] += model.priors
    labels = viterbi(scores, word_counts, penalty)
    for doc in map(slice, doc_offsets, doc_offsets + word_counts):
        yield _summarise(
            model.languages, labels[doc], scores[:, doc], starts[doc], lengths[doc]
        )


def _summarise(
    languages: list[str],
    labels: np.ndarray,
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple:
    """Aggregate one document's word-level labels into (lang_pred, score, spans)."""
    if not len(labels):
        return UNDETERMINED, 0.0, []
    letter_counts = np.bincount(labels, lengths)
    top_label = letter_counts.argmax()
    log_scores = scores.sum(axis=1, where=labels == top_label, dtype=np.float64)
    posterior = np.exp(log_scores[top_label] - np.logaddexp.reduce(log_scores))
    boundaries = (np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist()
    spans = [
        (starts[first], starts[end - 1] + lengths[end - 1], languages[labels[first]])
        for first, end in zip([0, *boundaries], [*boundaries, len(labels)])
    ]
    return (
        languages[top_label],
        letter_counts[top_label] / letter_counts.sum() * posterior,
        spans,
    )
