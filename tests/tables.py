"""Small source tables for tests. All names, counts and malformed documents are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.cases import COUNT_COLUMNS, LOAD_COLUMNS, TEXT_COLUMNS

_TEXT = pa.string()
_LONG = pa.int64()
_MOMENT = pa.timestamp("us")
_LOAD_TYPES = {
    **dict.fromkeys(TEXT_COLUMNS, _TEXT),
    **dict.fromkeys(COUNT_COLUMNS, _LONG),
}
_INFERRED_TYPES = {"tanggal": pa.date32(), "kode_prov": _LONG, "kode_kab": _LONG}
_REVISION_TYPES = {"revision_id": _LONG, "report_id": _LONG, "revised_at": _MOMENT}

SCHEMAS = {
    "case_reports": pa.schema(
        {
            "report_id": _LONG,
            **_LOAD_TYPES,
            "clinic_id": _LONG,
            "note": _TEXT,
            "received_at": _MOMENT,
        }
    ),
    "report_files": pa.schema(
        {"file_id": _LONG, "file_name": _TEXT, "fetched_at": _MOMENT, "body": _TEXT}
    ),
    "report_revisions": pa.schema(
        {**_REVISION_TYPES, "withdrawn": pa.bool_(), **_LOAD_TYPES}
    ),
    "numeric_reports": pa.schema(
        {**_LOAD_TYPES, **_INFERRED_TYPES, **dict.fromkeys(COUNT_COLUMNS, pa.float64())}
    ),
    "district_register": pa.schema(
        {"kode_kab": _TEXT, "population": _LONG, "merged_into": _TEXT}
    ),
    "district_borders": pa.schema({"kode_kab": _TEXT, "neighbour_kab": _TEXT}),
}

EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "n/a",
    "2021-9-5",
    "2021-09-05 00:00:00",
    "2021-9-5 x\ny",
    "05/09/2021",
    "5/9/2021",
    "31/02/2021",
    " 2021-09-05",
    "2021-09-05 ",
    "2021-09-05\n",
    "\t2021-09-05",
    "2021-09-05T00:00",
    "2021-02-29",
    "2020-02-29",
    "2021-13-01",
    "0000-00-00",
    "0000-01-01",
    "2021",
    "2021-09",
    "+2021-09-05",
    "２０２１-09-05",
    "😀😀😀😀😀😀😀😀",
    "all",
    "2020-12-31",
]
EDGE_CASE_CODES = [None, "", " ", "1101 ", "all", "Z", "z", "～", "😀", "1100"]
EDGE_CASE_NAMES = [
    None,
    "",
    "ALPHA",
    "Alpha ",
    "Caf\u00e9",
    "Cafe\u0301",
    'O\'Neil "Bay"',
]
EDGE_CASE_COUNTS = [None, None, None, 0, -3, -400, 900, 6_000_000_000]
EDGE_CASE_JSON_COUNTS = [
    "7",
    7.0,
    "-7",
    "7.0",
    None,
    1.5,
    "n/a",
    "",
    "1,204",
    True,
    [3],
    " 7",
    "07",
    2**63,
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"data": {"content": [{"tanggal": "2021-',
    "null",
    "[]",
    "7",
    '{"data": null}',
    '{"data": {"content": {}}}',
    '{"data": {"content": []}}',
    '{"data": {"content": [{}]}}',
    '{"data": {"content": [{}, null]}}',
    '{"data": {"content": [{}, 3]}}',
    '{"Data": {"content": [{}]}}',
    '{"data": {"content": [{}]}} trailing',
    '[{"data": {"content": [{}]}}]',
    '{"data": {"content": [{"b": 1, "B": 2, "\\u00c4": 1}, {"ä": 1, "A": 0}, {"a": null}]}}',
    '{"data": {"content": [{"tanggal": 1, "tanggal": "2021-09-05", "kode_prov": true, '
    '"note": [1, {"b": "\\""}]}]}}',
]

_FIRST_DAY = date(2021, 8, 20)
_DISTRICTS = [
    f"{province}{number:02}" for province in ("11", "9", "32") for number in range(1, 9)
]


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using a source table's schema. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), SCHEMAS[table])


def make_df(spark, rows, table="case_reports"):
    """Build a DataFrame from dicts using a source table's schema."""
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(make_arrow_table(table, rows), schema)


def make_report(day="2021-03-01", district="1101", cases=1, **fields):
    """Build one case report row, using defaults for unspecified fields."""
    defaults = {"report_id": 1, "kode_prov": "11", "received_at": datetime(2021, 3, 2)}
    day = day.isoformat() if isinstance(day, date) else day
    return {
        **defaults,
        "tanggal": day,
        "kode_kab": district,
        "suspect_diisolasi": cases,
        **fields,
    }


def make_envelope(*records):
    """Wrap records (dicts or serialized JSON) in a JSON response envelope."""
    serialized = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return '{"status_code": 200, "data": {"content": [' + ", ".join(serialized) + "]}}"


def make_landing_rows(bodies):
    """Build one landing table row per body, fetched on consecutive days, with IDs from 0."""
    return [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.json",
            "fetched_at": datetime(2021, 12, 1) + timedelta(days=file_id),
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]


def write_tables(folder, tables):
    """Write every source table as Parquet (empty if omitted) and return the folder path."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed):
    """Generate all source tables with many nulls, duplicates, ties, hot keys and malformed values."""
    rng = random.Random(seed)
    reports = _random_reports(rng)
    return {
        "case_reports": reports,
        "report_files": _random_files(rng),
        "report_revisions": _random_revisions(rng),
        "numeric_reports": [_random_numeric_row(rng) for _ in range(200)],
        "district_register": _random_register(rng),
        "district_borders": _random_borders(rng),
    }


def _maybe_edge_case(rng, default, edge_cases, share=0.08):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_day(rng):
    return _FIRST_DAY + timedelta(days=rng.randrange(192))


def _random_content(rng, day):
    district = _maybe_edge_case(rng, rng.choice(_DISTRICTS), _DISTRICTS[:1], share=0.33)
    return {
        "tanggal": _maybe_edge_case(rng, day.isoformat(), EDGE_CASE_DATES),
        "kode_prov": _maybe_edge_case(
            rng, district[:-2], [*EDGE_CASE_CODES, "11", "9"]
        ),
        "nama_prov": _maybe_edge_case(
            rng, f"Province {district[:-2]}", EDGE_CASE_NAMES
        ),
        "kode_kab": _maybe_edge_case(
            rng, district, [*EDGE_CASE_CODES, None, None, None], share=0.12
        ),
        "nama_kab": _maybe_edge_case(
            rng, f"District {district}", EDGE_CASE_NAMES, share=0.2
        ),
        **{
            name: _maybe_edge_case(rng, rng.randrange(9), EDGE_CASE_COUNTS)
            for name in COUNT_COLUMNS
        },
    }


def _random_reports(rng):
    deliveries = {}
    for _ in range(1500):
        day = _random_day(rng)
        delay = timedelta(
            rng.choice([-2, 0, 1, 1, 3, 4, 7, 8, 40]), hours=rng.choice([0, 0, 9])
        )
        key = {
            "report_id": _maybe_edge_case(rng, rng.randrange(-5, 4000), [7]),
            "received_at": datetime.combine(day, datetime.min.time()) + delay,
        }
        clinic_id = _maybe_edge_case(rng, rng.randrange(60), [None])
        extras = {"clinic_id": clinic_id, "note": rng.choice(EDGE_CASE_NAMES)}
        deliveries[tuple(key.values())] = {**key, **_random_content(rng, day), **extras}
    rows = list(deliveries.values())
    rows += rng.choices(rows, k=100) + rows[:1] * 700
    rng.shuffle(rows)
    return rows


def _random_revisions(rng):
    rows = []
    for revision_id in rng.sample(range(1000), 400):
        withdrawn = rng.random() < 0.3
        rows.append(
            {
                "revision_id": revision_id,
                "report_id": _maybe_edge_case(rng, rng.randrange(1200), [7, 8]),
                "revised_at": datetime(2021, 10, rng.randrange(1, 4)),
                "withdrawn": withdrawn,
                **(
                    {}
                    if withdrawn and rng.random() < 0.8
                    else _random_content(rng, _random_day(rng))
                ),
            }
        )
    return rows + rng.choices(rows, k=40)


def _random_files(rng):
    bodies = list(EDGE_CASE_BODIES)
    for _ in range(30):
        convert_case = rng.choice([str.lower, str.lower, str.upper, str.title])
        records = [
            _random_record(rng, convert_case) for _ in range(rng.randrange(1, 9))
        ]
        document = {"data": {"metadata": {"Note": 1}, "content": records + records[:1]}}
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        bodies.append(json.dumps(document, **json_options))
    bodies += rng.choices(bodies, k=15)
    rng.shuffle(bodies)
    files = make_landing_rows(bodies)
    for file in rng.sample(files, 20):
        file["fetched_at"] = datetime(2022, 1, 1)
    return files


def _random_record(rng, convert_case):
    record = _random_content(rng, _random_day(rng))
    for name in COUNT_COLUMNS:
        record[name] = _maybe_edge_case(
            rng, record[name], EDGE_CASE_JSON_COUNTS, share=0.04
        )
    record["kode_prov"] = _maybe_edge_case(
        rng, record["kode_prov"], [11, 32, 9.5], share=0.3
    )
    record["note"] = rng.choice([*EDGE_CASE_NAMES, 'ends in \\": ', ":", "line\nbreak"])
    record["channel"] = rng.choice(["app", {"kind": "fax", "Kind": 2.5}, False, 10**25])
    field_names = rng.sample(
        [*LOAD_COLUMNS, "note", "channel"], rng.choice([15, 18, 18])
    )
    return {convert_case(name): record[name] for name in field_names}


def _random_numeric_row(rng):
    edge_cases = [
        None,
        float("nan"),
        -0.0,
        -4.0,
        2.0**53,
        1.5,
        1e-300,
        float("inf"),
        2.0**63,
        -1e30,
    ]
    return {
        "tanggal": _maybe_edge_case(rng, _random_day(rng), [None]),
        "kode_kab": rng.choice([None, 0, -1, 9, 10, 1101]),
        **{
            name: _maybe_edge_case(rng, float(rng.randrange(9)), edge_cases, 0.05)
            for name in COUNT_COLUMNS
        },
    }


def _random_register(rng):
    chain, rest = _DISTRICTS[:10], _DISTRICTS[10:]
    mergers = dict(zip(chain, chain[1:]))
    mergers.update(
        {rest[0]: rest[0], rest[1]: rest[2], rest[2]: rest[1], rest[3]: rest[1]}
    )
    mergers.update({rest[4]: "unlisted", rest[5]: chain[4], "": "😀"})
    return [
        {
            "kode_kab": code,
            "population": _maybe_edge_case(
                rng, rng.choice([2000, 5000, 7000, 20000]), [None, 0, -1]
            ),
            "merged_into": mergers.get(code),
        }
        for code in [*_DISTRICTS[:-1], "", "😀", "～", "never reports"]
    ]


def _random_borders(rng):
    nodes = rng.sample([*_DISTRICTS, "😀", "～", "never reports"], 24)
    edges = [rng.sample(edge, 2) for edge in zip(nodes, nodes[1:])]
    edges += rng.choices(edges, k=5) + [
        (nodes[0], nodes[0]),
        (nodes[3], nodes[9]),
        (None, None),
    ]
    edges += [
        (nodes[1], None),
        (None, nodes[2]),
        (nodes[0], "unlisted"),
        ("unlisted", nodes[-1]),
    ]
    return [
        {"kode_kab": district, "neighbour_kab": neighbour}
        for district, neighbour in edges
    ]
