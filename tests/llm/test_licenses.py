"""Tests for license scanning against brute-force Dice scoring. Copyright holders are fictional."""

import itertools
import random
import re
import textwrap
from fractions import Fraction

import pytest

from starmart.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, Template
from starmart.llm.licenses import scan_licenses
from starmart.llm.long_licenses import load_full_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def wording(license):
    return next(template.text for template in TEMPLATES if template.license == license)


@pytest.mark.parametrize("percent", [60, 85])
def test_pruning_preserves_all_matches(spark, percent):
    rng, texts = random.Random(7), []
    for template in [*TEMPLATES[:12] * 10, *TEMPLATES[12::3]]:
        words, noise_rate = template.text.split(), rng.choice([0, 0.03, 0.08, 0.2])
        words = words[: round(len(words) * rng.choice([1, 1, 0.8, 0.7]))]
        words = [
            f"w{rng.randrange(9)}" if rng.random() < noise_rate else word
            for word in words
        ]
        texts.append("-".join(words + ["again"] * rng.choice([0, 0, 500])))
    references = [(template.license, bigrams(template.text)) for template in TEMPLATES]
    result = scan_licenses(
        make_documents(spark, enumerate(texts)), threshold_percent=percent
    ).collect()
    for row in result:
        doc_bigrams = bigrams(row.text)
        scores = [
            (name, Fraction(2 * len(doc_bigrams & ref), len(doc_bigrams) + len(ref)))
            for name, ref in references
        ]
        name, dice = max(scores, key=lambda item: item[1])
        expected = (name, float(dice)) if 100 * dice >= percent else (None, None)
        assert (row.license, row.dice) == expected
    assert 0.3 < sum(bool(row.license) for row in result) / len(texts) < 1


def test_reports_line_ranges_of_license_files_headers_and_notices(spark):
    header = textwrap.indent(textwrap.fill(wording("Apache-2.0"), 60), " * ")
    last_line = header.count("\n") + 1
    rows = [
        (
            1,
            "Copyright 2020 Made Up Ltd\nAll rights reserved.\n"
            + wording("BSD-3-Clause").upper(),
        ),
        (2, f"/*\n{header}\n */\n{generate_text(1, 900)}"),
        (
            3,
            f"{generate_text(2, 24)}\nAll rights reserved.\nLicenced under CC BY-NC 4.0.\n{generate_text(3, 24)}",
        ),
        (4, "This work is licensed under the Made Up License."),
        (
            5,
            f"{generate_text(5, 24)}. By Made Up Ltd. Released under the MIT License. {generate_text(6, 9)}",
        ),
    ]
    result = {
        row.doc_id: row for row in scan_licenses(make_documents(spark, rows)).collect()
    }
    spans = {
        doc_id: [match[:3] for match in row.license_matches]
        for doc_id, row in result.items()
    }
    assert spans[1] == [(0, rows[0][1].strip().count("\n"), "BSD-3-Clause")]
    assert spans[2] == [(1, last_line, "Apache-2.0")]
    assert spans[3] == [
        (2, 2, "LicenseRef-All-Rights-Reserved"),
        (3, 3, "CC-BY-NC-4.0"),
    ]
    assert spans[5] == [(1, 1, "MIT")]
    assert (result[3].license, result[3].dice, spans[4]) == ("CC-BY-NC-4.0", 1.0, [])


def test_edge_case_rows_have_no_false_matches_and_ties_use_first_template(spark):
    templates = [
        Template("none", ""),
        Template("b", "Two words"),
        Template("a", "two, words"),
    ]
    df = with_colliding_columns(make_documents(spark, EDGE_CASE_ROWS))
    result = scan_licenses(df, templates=templates).collect()
    expected = ["b" if "two" in str(text) else None for _, text in EDGE_CASE_ROWS]
    assert [row.license for row in result] == expected
    assert_columns_preserved(result)


def unwrapped(license):
    return " ".join(wording(license).split())


def matches(spark, texts, **options):
    result = scan_licenses(make_documents(spark, enumerate(texts)), **options).collect()
    return [[tuple(match) for match in row.license_matches] for row in sorted(result)]


def test_detects_license_inside_long_line(spark):
    prefix = generate_text(1, 300, per_line=300)
    suffix = generate_text(2, 55, per_line=55)
    cases = [
        (name, sep) for name in ("MIT", "Apache-2.0", "GPL-2.0") for sep in (". ", " ")
    ]
    texts = [
        sep.join([prefix, unwrapped(name).rstrip("."), suffix]) for name, sep in cases
    ]
    expected = [[(0, 0, name, 1.0, len(bigrams(wording(name))))] for name, _ in cases]
    assert matches(spark, texts) == expected


def test_detects_all_concatenated_licenses(spark):
    cases = [
        ["MIT", "BSD-3-Clause"],
        ["BSD-3-Clause", "MPL-2.0"],
        ["MIT", "ISC", "MIT", "MIT"],
    ]
    texts = ["\n\n".join(map(wording, names)) for names in cases]
    texts += [" ".join(map(unwrapped, names)) for names in cases]
    actual = [
        [match[2:4] for match in doc_matches] for doc_matches in matches(spark, texts)
    ]
    assert actual == [[(name, 1.0) for name in names] for names in cases * 2]


@pytest.mark.parametrize("percent", [60, 85])
def test_span_search_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def generate_phrase(min_words, max_words):
        return " ".join(rng.choices("abcde", k=rng.randint(min_words, max_words)))

    def match_span(lines, first, last):
        span_bigrams = bigrams(" ".join(lines[first : last + 1]))
        overlaps = [
            (name, len(span_bigrams & ref), len(span_bigrams) + len(ref))
            for name, ref, _ in references
        ]
        name, shared, total = max(overlaps, key=lambda overlap: Fraction(*overlap[1:]))
        return 200 * shared >= percent * total and (
            first,
            last,
            name,
            2 * shared / total,
            shared,
        )

    def iter_candidate_spans(lines):
        for first, last in itertools.combinations_with_replacement(
            range(len(lines)), 2
        ):
            words = " ".join(lines[first : last + 1]).split()
            span_bigrams = bigrams(" ".join(words))
            leading_bigrams = bigrams(" ".join(words[: len(lines[first].split()) + 1]))
            for _, ref, ref_length in references:
                margin = 200 * len(span_bigrams & ref) - percent * (
                    len(span_bigrams) + len(ref)
                )
                if margin >= 0 and leading_bigrams & ref:
                    yield -margin, abs(len(words) - ref_length), len(words), first, last

    def compute_expected_matches(lines):
        selected = []
        for *_, first, last in sorted(iter_candidate_spans(lines)):
            if all(last < other[0] or other[1] < first for other in selected):
                selected.append(match_span(lines, first, last))
        full_match = match_span(lines, 0, len(lines) - 1)
        return (
            [full_match]
            if full_match and {match[2] for match in selected} == {full_match[2]}
            else sorted(selected)
        )

    templates = [Template(f"t{n}", generate_phrase(3, 14)) for n in range(8)]
    references = [(name, bigrams(text), len(text.split())) for name, text in templates]
    texts = [
        [generate_phrase(1, 3) for _ in range(rng.randint(1, 30))] for _ in range(300)
    ]
    actual = matches(
        spark, map("\n".join, texts), templates=templates, threshold_percent=percent
    )
    assert actual == [compute_expected_matches(lines) for lines in texts]
    assert any(len(doc_matches) > 1 for doc_matches in actual)


def test_detects_full_text_of_every_named_license(spark):
    texts = {
        name: wording(name) for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")
    }
    texts |= load_full_texts()
    assert set(texts) == {template.license for template in TEMPLATES} - {
        RIGHTS_RESERVED
    }
    actual = [
        [match[2:] for match in doc_matches]
        for doc_matches in matches(spark, texts.values())
    ]
    assert actual == [[(name, 1.0, len(bigrams(text)))] for name, text in texts.items()]


def test_long_license_matches_without_appendix_and_does_not_mask_adjacent_licenses(
    spark,
):
    full_texts = load_full_texts()
    cases = {
        full_texts["GPL-2.0"].partition("END OF TERMS")[0]: ["GPL-2.0"],
        full_texts["Apache-2.0"].partition("END OF TERMS")[0]: ["Apache-2.0"],
        full_texts["LGPL-3.0"] + full_texts["GPL-3.0"]: ["LGPL-3.0", "GPL-3.0"],
        full_texts["GPL-3.0"] + wording("MIT"): ["GPL-3.0", "MIT"],
        " ".join(
            f"{generate_text(1, 900)} {full_texts['MPL-2.0']} {generate_text(2, 900)}".split()
        ): ["MPL-2.0"],
    }
    assert [
        [match[2] for match in doc_matches] for doc_matches in matches(spark, cases)
    ] == list(cases.values())


def test_lgpl_2_0_header_is_not_misclassified_as_related_license(spark):
    header = unwrapped("LGPL-2.1").replace("version 2.1", "version 2")
    actual = matches(spark, [header, header.replace("Lesser", "Library")])
    assert [[match[2] for match in doc_matches] for doc_matches in actual] == [
        ["LGPL-2.0"]
    ] * 2
