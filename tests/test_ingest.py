"""Tests for ingesting JSON documents into the lake. The invalid documents are synthetic."""

import json
import random
from collections import Counter

import pytest

from starmart.errors import InputError
from starmart.maintenance.file_ledger import ingest_new_files
from starmart.plans.ingest import get_extra_field, ingest
from starmart.quality.files import audit_files, build_field_inventory
from starmart.sources.files import read_documents
from starmart.streaming.warehouse import landing_job
from tests.compare import collect_rows
from tests.tables import make_envelope, make_df, make_landing_rows

BODIES_BY_VERDICT = {
    "ok": [
        make_envelope(),
        make_envelope({}),
        f" \n{make_envelope({'a': {'b': 1, 'B': 2}})}\r\n",
        make_envelope('{"a": 1, "a": 2}'),
        '{"corrupt": 1, "fence": "no", "items": 2, "DATA": 3, "data": {"content": [{}]}}',
    ],
    "malformed": [
        None,
        "",
        make_envelope({"a": 1})[:-1],
        make_envelope({"a": 1}) * 2,
        make_envelope({"a": 1}) + "]}",
        make_envelope({}) + "," + make_envelope({}),
        '{"a": 1}, {"a": 2}]}}',
        make_envelope("{'a': 1}"),
        make_envelope('{"a": NaN}'),
        make_envelope('{"a": 1,}'),
        make_envelope('{"suspect_diisolasi": 01e2}'),
        make_envelope('{"a": "line\nbreak"}'),
        '{"data": 3, "x": tru}',
        make_envelope({}) + ',{"is_end":true}]} <html>junk',
        make_envelope({}) + ',{"fence":"0"}]} <html>junk',
        '{}], "items": [{}, ' + make_envelope({}),
        make_envelope("{1.25: 3}"),
        make_envelope('{"a": 01.25}'),
    ],
    "no_content": [
        "null",
        '"text"',
        f"[{make_envelope({})}]",
        '{"data": [{"content": [{}]}]}',
        '{"data": {"Content": [{}]}}',
        '{"data": {"content": {"a": 1}}}',
        '{"data": {"content": "[{}]"}}',
        make_envelope({}, "null"),
        make_envelope({}, '""'),
        make_envelope("[{}]"),
    ],
    "name_clash": [
        make_envelope({"a": 1, "A": 2}),
        make_envelope({"Ä": 1}, {"ä": None}),
    ],
}


def make_documents(spark, *bodies):
    return make_df(spark, make_landing_rows(bodies), "report_files")


def test_audit_assigns_expected_verdicts(spark):
    cases = [
        (body, verdict)
        for verdict, bodies in BODIES_BY_VERDICT.items()
        for body in bodies
    ]
    audit_rows = sorted(
        audit_files(make_documents(spark, *(body for body, _ in cases))).collect()
    )
    assert [
        (body, row.verdict) for (body, _), row in zip(cases, audit_rows, strict=True)
    ] == cases


def records_by_plain_parser(body):
    """Parse a document with ``json.loads`` and return its records, or its verdict if invalid."""
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed"
    match document:
        case {"data": {"content": list(content)}} if all(
            isinstance(r, dict) for r in content
        ):
            return content
    return "no_content"


def test_fuzzed_document_results_match_reference_parser(spark):
    rng = random.Random(6)
    valid_body = make_envelope(
        '{"tanggal": "a\\": ", "b": [{"c": -1.5e3}], "suspect_diisolasi": 7.25}', {}
    )
    bodies = []
    for _ in range(4000):
        body = valid_body
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(body) + 1)
            replacement = rng.choice(
                ["", *'{}[]",:\\ \n0.-eB', "null", "[]", "{}", '"B":1,']
            )
            body = (
                body[:start]
                + replacement
                + body[start + rng.choice([0, 0, 1, 1, 3, 60]) :]
            )
        bodies.append(body)

    verdicts, field_counts = {}, Counter()
    for file_id, records in enumerate(map(records_by_plain_parser, bodies)):
        keys = (
            []
            if isinstance(records, str)
            else [key for record in records for key in record]
        )
        has_collision = len(set(map(str.lower, keys))) < len(set(keys))
        verdicts[file_id] = (
            records if isinstance(records, str) else ("ok", "name_clash")[has_collision]
        )
        field_counts.update(keys)
    files_df = make_documents(spark, *bodies)
    assert set(verdicts.values()) == set(BODIES_BY_VERDICT)
    assert (
        dict(audit_files(files_df).select("file_id", "verdict").collect()) == verdicts
    )
    assert (
        dict(
            build_field_inventory(files_df)
            .groupBy("field_name")
            .sum("records")
            .collect()
        )
        == field_counts
    )


def test_folder_ingest_loads_valid_data_and_quarantines_invalid(
    spark, namespace, tmp_path
):
    valid_record = (
        '{\n"TANGGAL": "2021-03-01",\n"Kode_Prov": 32, "Channel": {"kind": "fax"}}'
    )
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "good.json").write_text(
        make_envelope(valid_record, {"suspect_diisolasi": 1.5})
    )
    (tmp_path / "clash.json").write_text(
        make_envelope({"b": 1, "a": 1}, {"A": 1, "B": 1})
    )
    (tmp_path / "bytes.json").write_bytes(make_envelope('{"a": "é"}').encode("latin-1"))
    for _ in range(2):
        ingest(tmp_path, namespace, "cases")

    lake_df = namespace.read("cases")
    lake_rows = collect_rows(
        lake_df, "tanggal", "kode_prov", "kode_kab", get_extra_field("channel")
    )
    assert lake_rows == Counter([("2021-03-01", "32", None, '{"kind":"fax"}')])
    rejected_documents_df = namespace.read("cases_rejected_documents")
    assert collect_rows(rejected_documents_df, "reason", "clashing_keys") == Counter(
        [("name_clash", "a,b"), ("malformed", None)]
    )
    rejected_records = collect_rows(
        namespace.read("cases_rejected_records"), "record_no", "bad_counts", "record"
    )
    assert rejected_records == Counter(
        [(1, "suspect_diisolasi", '{"suspect_diisolasi":"1.5"}')]
    )


def test_counts_are_never_rounded(spark, namespace):
    valid = {
        "7.0": 7,
        '"-7"': -7,
        "12E2": 1200,
        "9007199254740993.0": 2**53 + 1,
        "null": None,
    }
    invalid = [
        "1.00000000000000000001",
        "1e-400",
        "1e400",
        "9223372036854775808",
        '""',
        "true",
        "[3]",
    ]
    texts = [*valid, *invalid]
    records = [
        f'{{"note": {n}, "Suspect_Diisolasi" : {text}}}' for n, text in enumerate(texts)
    ]
    ingest(make_documents(spark, make_envelope(*records)), namespace, "cases")
    lake_rows = namespace.read("cases").select("*", get_extra_field("note")).collect()
    assert {texts[int(row.note)]: row.suspect_diisolasi for row in lake_rows} == valid
    assert namespace.read("cases_rejected_records").count() == len(invalid)


def test_non_string_codes_preserve_raw_json_text(spark, namespace):
    codes = ["32", "32.0", "32.50", "32010000.0", "1e3", "true", '[1,"a"]', "9" * 30]
    records = [f'{{"kode_kab": {code}}}' for code in codes]
    ingest(make_documents(spark, make_envelope(*records)), namespace, "cases")
    assert collect_rows(namespace.read("cases"), "kode_kab") == Counter(
        (code,) for code in codes
    )


def test_duplicate_json_key_keeps_last_value(spark, namespace):
    record = '{"note": "a", "suspect_diisolasi": "x", "n\\u006fte": null, "suspect_diisolasi": 2}'
    ingest(
        make_documents(spark, make_envelope(record)),
        namespace,
        "cases",
        {"note": "string"},
    )
    assert collect_rows(
        namespace.read("cases"), "note", "suspect_diisolasi"
    ) == Counter([(None, 2)])


class RawJsonNumber(str):
    """A JSON number literal that is serialized verbatim."""


def serialize_json(value, rng=None):
    """Serialize to compact JSON, adding random whitespace and escapes if ``rng`` is given."""

    def random_whitespace():
        return rng.choice(["", "", " ", "\n\t", " " * 70]) if rng else ""

    def escape_char(char):
        if rng and ord(char) < 0x10000 and rng.random() < 0.3:
            return f"\\u{ord(char):04x}"
        return json.dumps(char, ensure_ascii=False)[1:-1]

    match value:
        case RawJsonNumber():
            text = value
        case str():
            text = '"' + "".join(map(escape_char, value)) + '"'
        case list():
            text = "[" + ",".join(serialize_json(item, rng) for item in value) + "]"
        case dict():
            pairs = (
                f"{serialize_json(key, rng)}:{serialize_json(item, rng)}"
                for key, item in value.items()
            )
            text = "{" + ",".join(pairs) + "}"
        case _:
            text = json.dumps(value)
    return random_whitespace() + text + random_whitespace()


def test_values_do_not_depend_on_whitespace_or_escapes(spark, namespace):
    rng = random.Random(11)
    numbers = [
        "32010000.0",
        "12345678.50",
        "1e400",
        "1.25",
        "-0",
        "-0.0",
        "7.0",
        "1E+2",
    ]
    numbers.append("9" * 1200)
    scalars = [
        *map(RawJsonNumber, numbers),
        None,
        True,
        "1.25",
        'a": 1.50, "\\',
        "é$1",
        "",
    ]

    def generate_value(depth):
        nested = (
            [
                [generate_value(depth - 1), generate_value(0)],
                {"kode_kab": generate_value(depth - 1)},
            ]
            if depth
            else []
        )
        return rng.choice(scalars + 4 * nested)

    def to_expected_text(item):
        return item if item is None or isinstance(item, str) else serialize_json(item)

    counts = [RawJsonNumber("9007199254740993.0")] * 3 + [
        RawJsonNumber("1.00000000000000000001")
    ]
    records = [
        {
            "kode_kab": generate_value(1),
            "note": generate_value(2),
            "suspect_diisolasi": rng.choice(counts),
        }
        for _ in range(400)
    ]
    bodies = [
        serialize_json({"data": {"content": [record]}}, rng) for record in records
    ]
    ingest(make_documents(spark, *bodies), namespace, "cases")
    columns = "file_id", "kode_kab", get_extra_field("note"), "suspect_diisolasi"
    assert collect_rows(namespace.read("cases"), *columns) == Counter(
        (
            file_id,
            to_expected_text(record["kode_kab"]),
            to_expected_text(record["note"]),
            2**53 + 1,
        )
        for file_id, record in enumerate(records)
        if record["suspect_diisolasi"] == counts[0]
    )


def test_extra_fields_are_stored_without_changing_schema(spark, namespace):
    extra_fields = {"Usual": 1, "File_ID": 3, "two words.": 4, "": 5} | {
        f"f{n}": n for n in range(300)
    }
    ingest(make_documents(spark, make_envelope({})), namespace, "plain")
    ingest(make_documents(spark, make_envelope(extra_fields)), namespace, "cases")
    lake_df = namespace.read("cases")
    assert lake_df.dtypes == namespace.read("plain").dtypes
    assert lake_df.first().extra_fields == {
        name.lower(): str(n) for name, n in extra_fields.items()
    }
    assert lake_df.select("file_id", get_extra_field("file_id")).collect() == [(0, "3")]


def test_declared_extras_are_cast_and_type_mismatches_kept_as_text(spark, namespace):
    extras = {"N": "bigint", "x.y": "double", "body": "boolean"}
    records = [
        '{"n": "7.0", "X.Y": 1.50, "Body": false}',
        '{"n": 1.5, "X.Y": "NaN", "Body": "true"}',
        '{"n": true, "X.Y": 1e400, "Body": [true, 1.50]}',
    ]
    ingest(make_documents(spark, make_envelope(*records)), namespace, "cases", extras)
    assert namespace.read("cases").select(
        "n", "`x.y`", "body", "extra_fields"
    ).collect() == [
        (7, 1.5, False, {}),
        (None, None, None, {"n": "1.5", "x.y": "NaN", "body": "true"}),
        (None, None, None, {"n": "true", "x.y": "1e400", "body": "[true,1.50]"}),
    ]
    for invalid_extras in (
        {"Tanggal": "string"},
        {"a": "string", "A": "string"},
        {"a": "date"},
    ):
        with pytest.raises(InputError):
            ingest(make_documents(spark), namespace, "cases", invalid_extras)


def test_reingest_overwrites_rows_schema_and_quarantine(spark, namespace):
    namespace.replace("cases", spark.range(3))
    initial_files_df = make_documents(
        spark, make_envelope({"old": 1}, {"old": 2}), "<html>"
    )
    ingest(initial_files_df, namespace, "cases", {"old": "bigint"})
    ingest(
        make_documents(spark, make_envelope({"new": 3})),
        namespace,
        "cases",
        {"new": "string"},
    )
    lake_df = namespace.read("cases")
    assert "old" not in lake_df.columns
    assert collect_rows(lake_df, "new") == Counter([("3",)])
    assert namespace.read("cases_rejected_documents").isEmpty()


def test_all_ingest_modes_share_schema_and_account_for_every_file(
    spark, namespace, tmp_path
):
    landing_dir = tmp_path / "the landing"
    extras = {"n": "bigint"}
    (landing_dir / "deep" / "_inner").mkdir(parents=True)
    for i, name in enumerate(
        ["a.json", "_a=b.json", "_b.json", ".c", "deep/_inner/d.json"]
    ):
        (landing_dir / name).write_text(make_envelope({"n": i}))
    (landing_dir / "deep" / "no bytes.json").touch()
    for _ in range(2):
        ingest(landing_dir, namespace, "whole", extras)
        ingest_new_files(
            read_documents(spark, landing_dir), namespace, "appended", extras=extras
        )
        landing_job(landing_dir, namespace, "watched", extras).catch_up(
            tmp_path / "progress"
        )
        if not (landing_dir / "later.json").exists():
            (landing_dir / "later.json").write_text(make_envelope({"n": 9}))

    for table in ("whole", "appended", "watched"):
        lake_df = namespace.read(table).drop("batch_id")
        assert lake_df.dtypes == namespace.read("whole").dtypes
        assert collect_rows(lake_df, "n") == {(0,): 1, (1,): 1, (9,): 1}
        reasons = collect_rows(namespace.read(f"{table}_rejected_documents"), "reason")
        assert reasons == {("hidden_name",): 3, ("empty_file",): 1}


def test_field_inventory_infers_types_from_json_syntax(spark):
    literals_by_type = {
        "integer": ["-0", "1" * 50],
        "float": ["7.0", "1e3", "1e400"],
        "string": [
            '"7"',
            '""',
            '"{}"',
            '"true"',
            r'"a\": "',
            r'"\\"',
            '"' + r"\n" * 50_000 + '"',
        ],
        "boolean": ["false"],
        "null": ["null"],
        "array": ['["a", ":", "b"]'],
        "object": ['{"a": "b", "a": 1}'],
    }
    values = [
        (json_type, text)
        for json_type, texts in literals_by_type.items()
        for text in texts
    ]
    record = ", ".join(f'"{i}" :\n{text}' for i, (_, text) in enumerate(values))
    inventory_df = build_field_inventory(
        make_documents(spark, make_envelope("{" + record + "}"))
    )
    expected = [(str(i), json_type) for i, (json_type, _) in enumerate(values)]
    assert collect_rows(inventory_df, "field_name", "json_type") == Counter(expected)
