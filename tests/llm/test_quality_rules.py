"""Test quality metrics against a Python reference, and host filtering. All hosts are fake."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.quality_rules import (
    fit_beta_prior,
    evaluate_hosts,
    compute_quality_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_quality_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), ["a ", "b ", "ab ", "# ", "\n", "😀", "c\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    repeated_text = generate_text("half", 25)
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        *(f"{repeated_text} {generate_text(2, n)} {repeated_text}" for n in (49, 50)),
    ]
    docs_df = with_colliding_columns(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    result = compute_quality_metrics(docs_df).collect()
    assert len(result) == len(texts) + len(EDGE_CASE_ROWS)
    for row in result:
        assert reference_counts(row.text or "").items() <= row.asDict().items()
    assert_columns_preserved(result)


def test_rejects_host_only_with_sufficient_evidence(spark, either_join):
    host_counts = {f"good{n}.example": (2 + n % 3, 20) for n in range(12)}
    host_counts |= {
        "https://WWW.Spam.example:80/a?b": (150, 10),
        "spam.example": (0, 1),
    }
    host_counts |= {"small.example": (2, 1), None: (30, 1), "": (30, 1)}
    texts = [
        (text, host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in [None] * n_failed + [generate_text(1, 60)] * n_passed
    ]
    docs_df = make_documents(spark, [(None, text, None, host) for text, host in texts])
    result = evaluate_hosts(
        compute_quality_metrics(with_colliding_columns(docs_df))
    ).collect()
    assert len(result) == len(texts)
    assert {row.host for row in result if row.host_rejected} == {"spam.example"}
    assert all(
        row.kept == (not row.base_failed and row.host != "spam.example")
        for row in result
    )
    rates = {row.host: row.host_failure_rate for row in result}
    assert (
        rates["good0.example"] > 2 / 22
        and rates["small.example"] < 2 / 3
        and not rates[None]
    )
    assert_columns_preserved(result, replaced=["kept", "host"])


def test_recovers_beta_prior_from_varied_sample_sizes(spark):
    rng = np.random.default_rng(2)
    trials = rng.integers(1, 200, 3000)
    failures = rng.binomial(trials, rng.beta(2, 8, 3000))
    hosts_df = spark.createDataFrame(
        zip(failures.tolist(), trials.tolist()), "bad long, n long"
    )
    assert fit_beta_prior(hosts_df, col("bad"), col("n")) == pytest.approx(
        (2, 8), rel=0.15
    )
