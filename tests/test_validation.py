"""Tests for request body validation. The malformed bodies are synthetic."""

import json
import math
import random
import re
from decimal import Decimal

from tests.samples import make_request_body, make_request_row
from tests.support import add_rows, assert_same_rows
from txrisk.operators.validation import valid_requests, validate
from txrisk.plans.requests import validate_requests
from txrisk.schema import FEATURE_COLUMNS, FEATURES
from txrisk.sources.tables import create_local_dataframe

# (JSON value, expected integer field, expected amount); None means the value is rejected.
NUMERIC_LITERAL_CASES = [
    ("14", 14, 14.0),
    ("14.0", 14, 14.0),
    ("-0.0", 0, 0.0),
    ('"14"', 14, 14.0),
    ('" +14.00 "', 14, 14.0),
    (r'"\u0031"', 1, 1.0),
    ("14.5", None, 14.5),
    ("14.0000000000000000001", None, 14.0),
    ("1e1", 10, 10.0),
    ("1.5E-1", None, 0.15),
    ('"1e1"', None, 10.0),
    ("true", 1, 1.0),
    ("false", 0, 0.0),
    ("9007199254740993.0", 2**53 + 1, 2.0**53),
    ("9223372036854775807", 2**63 - 1, 2.0**63),
    ("-9223372036854775808", -(2**63), -(2.0**63)),
    ("9223372036854775808", None, 2.0**63),
    ("1e19", None, 1e19),
    ("1e-400", None, 0.0),
    ("0e99999999999999999999", 0, 0.0),
    ("1.40000000000000000001e1", None, 14.0),
    ("-1400E-2", -14, -14.0),
    ("0.014e+3", 14, 14.0),
    ("9007199254740993e0", 2**53 + 1, 2.0**53),
    ("9223372036854775807e0", 2**63 - 1, 2.0**63),
    ("-9.223372036854775808e18", -(2**63), -(2.0**63)),
    ("9.223372036854775808e18", None, 2.0**63),
    ('["14", 0]', None, None),
    *(
        (text, None, None)
        for text in ("1e999", "null", "[1]", '{"v": 1}', '{"v": 1, "v": 2}')
    ),
    *(
        (f'"{text}"', None, None)
        for text in ("", "NaN", "Infinity", "1e999", "true", "1,5")
    ),
    *(
        (f'"{text}"', None, None)
        for text in ("1d", "0x1", "1_0", "١٤", r"14\n", r"\t14")
    ),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "14",
    f"[{make_request_body()}]",
    json.dumps(make_request_body()),
    make_request_body()[:-1],
    make_request_body() + "}",
    make_request_body() + "]",
    make_request_body() + make_request_body(),
    f"{make_request_body()},{make_request_body()}",
    f'{make_request_body()},{{"_seal": 0}}]',
    "\ufeff" + make_request_body(),
    make_request_body().replace('"', "'"),
    make_request_body().replace("}", ",}"),
    make_request_body().replace("14", "014"),
    make_request_body().replace("120.5", "0120.5"),
    make_request_body().replace("120.5", "+120.5"),
    make_request_body(math.nan),
    make_request_body(memo=math.inf),
    make_request_body(memo="a\tb").replace(r"\t", "\t"),
]


def validate_bodies(spark, bodies):
    requests_df = create_local_dataframe(
        spark, enumerate(bodies), "request_id int, json_body string"
    )
    return validate(requests_df.repartition(3)).sort("request_id").collect()


def test_numeric_field_coercion(spark):
    def make_bodies(field):
        return [
            make_request_body(**{field: "?"}).replace('"?"', text)
            for text, _, _ in NUMERIC_LITERAL_CASES
        ]

    hours = validate_bodies(spark, make_bodies("TX_HOUR"))
    amounts = validate_bodies(spark, make_bodies("TX_AMOUNT"))
    actual = [
        (case[0], h.tx_hour, a.tx_amount)
        for case, h, a in zip(NUMERIC_LITERAL_CASES, hours, amounts)
    ]
    assert actual == NUMERIC_LITERAL_CASES
    assert {tuple(e) for row in hours for e in row.errors} == {("TX_HOUR", "invalid")}


def test_body_must_be_single_strict_json_object(spark):
    actual = [
        (row.rejected_body, list(map(tuple, row.errors)))
        for row in validate_bodies(spark, MALFORMED_BODIES)
    ]
    assert actual == [(body, [("BODY", "malformed")]) for body in MALFORMED_BODIES]


def test_accepts_formatting_variants_extra_fields_and_duplicate_keys(spark):
    fields = json.loads(make_request_body())
    bodies = [
        f" \n{json.dumps(dict(reversed(fields.items())), indent=2)}\r\n",
        json.dumps(fields, separators=(",", ":")),
        make_request_body(
            previous={"TX_HOUR": None}, memo='}], "TX_HOUR": x', _seal="mine"
        ),
        '{"TX_HOUR": "soon", ' + make_request_body()[1:],
        make_request_body().replace("TX_HOUR", r"TX_\u0048OUR"),
    ]
    for row in validate_bodies(spark, bodies):
        assert [row[column] for column in FEATURE_COLUMNS] == list(fields.values())
        assert (row.is_valid, row.errors, row.rejected_body) == (True, [], None)


def test_duplicate_key_uses_last_value_even_if_invalid(spark):
    invalid_values = ('{"v": 1, "v": 2}', "null", "[]", "14.5")
    rows = validate_bodies(
        spark,
        [
            f'{make_request_body()[:-1]}, "TX_HOUR": {value}}}'
            for value in invalid_values
        ],
    )
    assert [dict(row.errors) for row in rows] == [{"TX_HOUR": "invalid"}] * len(
        invalid_values
    )


def test_reports_each_missing_or_invalid_field(spark):
    body = make_request_body(TX_DAY=None, TX_MONTH="June").replace("TX_HOUR", "tx_hour")
    row, empty_row = validate_bodies(spark, [body, "{}"])
    assert dict(row.errors) == {
        "TX_HOUR": "missing",
        "TX_DAY": "invalid",
        "TX_MONTH": "invalid",
    }
    assert dict(empty_row.errors) == dict.fromkeys(FEATURES, "missing")
    assert [row[column] for column in FEATURE_COLUMNS] == [None] * 7


def parse_with_stdlib(body):
    """Parse the seven features with the standard library, or return None for an invalid body."""
    try:
        fields = json.loads(body, parse_float=Decimal, parse_constant=int)
        amount, *others = raw_values = [fields[name] for name in FEATURES]
        numbers = [Decimal(value) for value in raw_values]
    except (ValueError, TypeError, KeyError, ArithmeticError):
        return None
    checks = [
        (amount, r"[ +\-.0-9eE]*"),
        *((value, r" *[+-]?[0-9][.0-9]* *") for value in others),
    ]
    if any(
        isinstance(value, str) and not re.fullmatch(regex, value)
        for value, regex in checks
    ):
        return None
    if math.isinf(numbers[0]) or any(
        abs(n) >= 2**63 or n != int(n) for n in numbers[1:]
    ):
        return None
    return float(numbers[0]), *map(int, numbers[1:])


def test_validation_matches_stdlib_parser_on_fuzzed_bodies(spark):
    rng = random.Random(5)
    bodies = []
    for _ in range(4000):
        body = rng.choice(
            [
                make_request_body(),
                make_request_body(TX_DAY=12.0),
                make_request_body("7.5", TX_HOUR="14", memo=[{}]),
            ]
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(body) + 1)
            inserted = rng.choice(["", *'0 .e-,"}]\\'])
            body = body[:position] + inserted + body[position + rng.randrange(2) :]
        bodies.append(body)
    expected = [
        (n, *values)
        for n, body in enumerate(bodies)
        if (values := parse_with_stdlib(body))
    ]
    requests_df = create_local_dataframe(
        spark, enumerate(bodies), "request_id int, json_body string"
    )
    assert 1000 < len(expected) < 3000
    assert_same_rows(valid_requests(requests_df.repartition(3)), expected)


def test_rejected_requests_are_quarantined_with_their_body(spark, tmp_path):
    add_rows(
        tmp_path,
        "predict_requests",
        [
            make_request_row(1, make_request_body()),
            make_request_row(2, make_request_body(TX_DAY=1.5)),
        ],
    )
    assert validate_requests(spark, str(tmp_path), str(tmp_path)).count() == 2
    (row,) = spark.read.parquet(f"{tmp_path}/requests/status=quarantined").collect()
    assert (row.request_id, row.rejected_body) == (2, make_request_body(TX_DAY=1.5))
    assert dict(row.errors) == {"TX_DAY": "invalid"}
