"""Validate scoring requests against the seven-field schema and coerce their values."""

from pyspark.sql import DataFrame

from txrisk.functions.parsing import (
    parse_decimal,
    parse_exact_integer,
    extract_json_literal,
    extract_single_object,
    parse_json_with_sentinel,
    parse_integer,
)
from txrisk.schema import FEATURE_COLUMNS, FEATURES, VALUE_TYPES

ERRORS_TYPE = "array<struct<field_name: string, reason: string>>"
AMOUNT, *WHOLE_FIELDS = FEATURES

# Most clients send only the seven fields, in order and as short numeric literals. Such a body is
# valid, and matching it with a regex is much faster than running the JSON parser.
FAST_PATH_BODY_PATTERN = (
    rf'\A\{{"{AMOUNT}": ?+(-?+(?!0\d)\d{{1,18}}+(?:\.\d++)?+)'
    + "".join(
        rf', ?+"{field}": ?+(-?+(?!0\d)\d{{1,18}}+)(?:\.0)?+' for field in WHOLE_FIELDS
    )
    + r"\}\z"
)


def validate(requests: DataFrame) -> DataFrame:
    """Replace each request's ``json_body`` with ``is_valid``, the seven features and ``errors``.

    The body must be exactly one JSON object with all seven fields. Extra fields are ignored, and
    duplicate keys use the last value. The amount must be a finite number and the other fields
    64-bit integers. Clients send loosely typed values, so ``14.0``, ``"14"`` and ``true`` are
    accepted. There are no range checks. A rejected request has null features and keeps its
    original body in ``rejected_body``.
    """
    field_errors_sql = ", ".join(
        f"if({column} IS NULL, struct('{feature}' AS field_name, "
        f"if(map_contains_key(_sent, '{feature}'), 'invalid', 'missing') AS reason), NULL)"
        for feature, column in zip(FEATURES, FEATURE_COLUMNS)
    )
    parsed_df = (
        _coerce(requests)
        .selectExpr(
            "*",
            f"if(is_valid, NULL, {parse_json_with_sentinel('json_body')}) AS _rejected",
        )
        .selectExpr("*", f"{extract_single_object('json_body', '_rejected')} AS _sent")
    )
    return parsed_df.selectExpr(
        *_passthrough_columns(requests),
        "is_valid",
        "if(is_valid, NULL, json_body) AS rejected_body",
        *(f"if(is_valid, {column}, NULL) AS {column}" for column in FEATURE_COLUMNS),
        "CASE WHEN is_valid THEN array() "
        "WHEN _sent IS NULL THEN array(struct('BODY' AS field_name, 'malformed' AS reason)) "
        f"ELSE array_compact(array({field_errors_sql})) END AS errors",
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass ``validate``, with the seven features in place of the body."""
    # Drop invalid rows with a generator. A filter would be pushed down below the projections,
    # where it would reparse each body for every field.
    inline_features_sql = (
        f"inline(if(is_valid, array(struct({', '.join(FEATURE_COLUMNS)})), NULL))"
    )
    return _coerce(requests).selectExpr(
        *_passthrough_columns(requests), inline_features_sql
    )


def _passthrough_columns(requests: DataFrame) -> list[str]:
    return [column for column in requests.columns if column != "json_body"]


def _coerce(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the seven feature columns, each null if coercion fails."""
    group_refs = ",".join(f"${i}" for i in range(1, len(FEATURES) + 1))
    is_fast_path = "_numerals != json_body"
    parse_sql = parse_json_with_sentinel(
        "json_body", ", ".join(f"{feature}: string" for feature in FEATURES)
    )
    integer_fields_sql = ", ".join(f"_body.{field}" for field in WHOLE_FIELDS)
    fallback_exprs = [
        "_amount[0]",
        *(f"_wholes[{i}]" for i in range(len(WHOLE_FIELDS))),
    ]
    return (
        requests.selectExpr(
            "*",
            f"regexp_replace(json_body, r'{FAST_PATH_BODY_PATTERN}', '{group_refs}') AS _numerals",
        )
        .selectExpr(
            "*",
            f"if({is_fast_path}, split(_numerals, ','), NULL) AS _plain",
            f"if({is_fast_path}, NULL, {parse_sql}) AS _parsed",
        )
        .selectExpr("*", f"{extract_single_object('json_body', '_parsed')} AS _body")
        .selectExpr(
            "*",
            f"{_parse_fields_sql(f'_body.{AMOUNT}', _parse_amount_sql())} AS _amount",
            f"{_parse_fields_sql(integer_fields_sql, _parse_integer_sql())} AS _wholes",
        )
        .selectExpr(
            "*",
            *(
                f"coalesce({sql_type}(_plain[{i}]), {fallback_exprs[i]}) AS {column}"
                for i, (column, sql_type) in enumerate(VALUE_TYPES.items())
            ),
        )
        .selectExpr(
            "*",
            " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_COLUMNS) + " AS is_valid",
        )
    )


def _parse_fields_sql(fields_sql: str, value_sql: str) -> str:
    """Build SQL that parses each field from its ``literal`` (number or boolean), else ``text``."""
    struct_sql = f"struct({extract_json_literal('sent', 'json_body')} AS literal, trim(sent) AS text)"
    coerce_sql = f"CASE field.literal WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE {value_sql} END"
    array_sql = f"transform(transform(array({fields_sql}), sent -> {struct_sql}), field -> {coerce_sql})"
    return f"if(_body IS NULL, NULL, {array_sql})"


def _parse_amount_sql() -> str:
    return parse_decimal("coalesce(field.literal, field.text)")


def _parse_integer_sql() -> str:
    # Exponent notation is accepted in JSON numbers but not in strings.
    integer_sql = parse_integer("coalesce(field.literal, field.text)")
    return f"coalesce({integer_sql}, {parse_exact_integer('field.literal')})"
