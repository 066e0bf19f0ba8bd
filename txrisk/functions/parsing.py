"""SQL expressions for strict string parsing. Each evaluates to null on invalid input.

Spark's casts alone are too permissive for external data: they accept ``1d`` or ``Infinity`` as a
number and ``2024`` as a timestamp. These parsers validate the format before casting.
"""

DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0*+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d\z"

JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Match from the end of the previous match to the next number or boolean, skipping quoted strings.
NEXT_JSON_LITERAL_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dtf-]++)*+)({JSON_NUMBER_PATTERN}|true|false)'
)
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal string with an optional exponent as a finite double."""
    return _if_matches(text, DECIMAL_PATTERN, finite_or_null(f"double({text})"))


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an integer that fits ``sql_type``, allowing a zero fractional part as in ``14.0``."""
    cast_expr = f"try_cast(substring_index({text}, '.', 1) AS {sql_type})"
    return _if_matches(text, INTEGER_PATTERN, cast_expr)


def parse_exact_integer(literal: str) -> str:
    """Parse a JSON number whose exact value is a 64-bit integer, such as ``1.4e1``."""
    mantissa = f"substring_index(lower({literal}), 'e', 1)"
    exponent = f"coalesce(try_cast(split_part(lower({literal}), 'e', 2) AS double), 0D)"
    digits = f"ltrim('-0', replace({mantissa}, '.'))"
    sig_digits = f"rtrim('0', {digits})"
    n_zeros = f"len({digits}) - len({sig_digits}) - len(split_part({mantissa}, '.', 2)) + {exponent}"
    expanded = f"if(startswith({literal}, '-'), '-', '') || {sig_digits} || repeat('0', int({n_zeros}))"
    return (
        f"CASE WHEN {digits} = '' THEN 0L "
        f"WHEN {n_zeros} >= 0 AND {n_zeros} < 19 THEN try_cast({expanded} AS bigint) END"
    )


def parse_timestamp_ntz(text: str) -> str:
    """Parse ``YYYY-MM-DD HH:MM:SS``, with a space or ``T`` separator, as ``timestamp_ntz``."""
    return _if_matches(text, TIMESTAMP_PATTERN, f"try_cast({text} AS timestamp_ntz)")


def parse_json_with_sentinel(text: str, fields: str | None = None) -> str:
    """Parse JSON with a sentinel so ``extract_single_object`` can verify it was fully consumed.

    ``from_json`` ignores anything after the first value. Wrapping the text in an array that ends
    with a sentinel forces all of it to be parsed as JSON. The sentinel is a hash of the text, so
    the input cannot forge it to close the array early. Objects are parsed as structs with the
    schema ``fields``, or as string maps if ``fields`` is omitted.

    ``from_json`` would also round numbers and conflate ``1`` with ``"1"``. To prevent this, each
    number and boolean is first quoted and wrapped in an array with the sentinel, from which
    ``extract_json_literal`` recovers the original text.
    """
    sentinel = f"xxhash64({text})"
    tagged = f"""regexp_replace({text}, r'{NEXT_JSON_LITERAL_PATTERN}', concat('$1["$2",', {sentinel}, ']'))"""
    wrapped = f"""concat('[', {tagged}, ',{{"_seal":', {sentinel}, '}}]')"""
    element_type = (
        f"struct<{fields}, _seal: string>" if fields else "map<string, string>"
    )
    return f"from_json({wrapped}, 'array<{element_type}>', {STRICT_JSON_OPTIONS})"


def extract_single_object(text: str, parsed: str) -> str:
    """Extract the object from ``parse_json_with_sentinel`` if ``text`` was exactly one object."""
    is_valid = (
        f"size({parsed}) = 2 AND get({parsed}, 1)._seal = string(xxhash64({text}))"
    )
    return f"if({is_valid}, {parsed}[0], NULL)"


def extract_json_literal(value: str, text: str) -> str:
    """Extract the original text of a number or boolean from ``parse_json_with_sentinel(text)``."""
    is_literal = f"""endswith({value}, concat('",', xxhash64({text}), ']'))"""
    return f"""if({is_literal}, split_part({value}, '"', 2), NULL)"""


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"if({text} RLIKE r'{pattern}', {value}, NULL)"
