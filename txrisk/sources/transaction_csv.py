"""Parse CSV transaction exports into declared types, mapping columns by header name.

Exports differ in their columns and column order, so each file is parsed against its own header.
Missing columns, empty cells and ``NaN`` become null. Lines with an unparseable value, or whose cell
count differs from the header's, are kept with their ``fault`` and raw text for quarantine.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txrisk.functions.features import with_features
from txrisk.functions.parsing import parse_timestamp_ntz, parse_decimal, parse_integer
from txrisk.operators.balance import target_partition_count
from txrisk.schema import (
    FEATURE_SOURCE_TYPES,
    ROW_KEY,
    TIME,
    TRANSACTION_TYPES,
    VALUE_TYPES,
)
from txrisk.workspace import lookup_table

# Header names used by the exports. The row index column may also have a blank header.
CSV_HEADERS = {column: column.upper() for column in TRANSACTION_TYPES} | {
    ROW_KEY: "Unnamed: 0"
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PARSE_ERRORS = ("wrong_width", "bad_time", "bad_number")
LINES_PER_CHUNK = 2000

# Matches a cell and its trailing comma: either quoted (inner quotes doubled) or without commas.
CELL_PATTERN = r'( *+"[^"]*+(?:""[^"]*+)*+" *+|[^,]*+),'


def split_into_chunks(
    csv_df: DataFrame, key: str, header: str = "lines[0]", line_offset: str = "0L"
) -> DataFrame:
    """Split each ``csv_text`` into chunks of ``lines`` with their ``first_line_no`` and ``header``.

    Chunks can be parsed independently, so a large file can be spread across tasks. If the text is
    only part of a file, pass the columns that hold its header and line offset.
    """
    chunks_sql = (
        f"transform(sequence(1, size(lines), {LINES_PER_CHUNK}), start -> struct({line_offset} "
        f"+ start AS first_line_no, slice(lines, start, {LINES_PER_CHUNK}) AS lines))"
    )
    strip_bom_sql = (
        rf"if(startswith({header}, '\uFEFF'), substr({header}, 2), {header})"
    )
    return (
        csv_df.selectExpr("*", r"split(replace(csv_text, '\r\n', '\n'), '\n') AS lines")
        .selectExpr(key, f"{strip_bom_sql} AS header", f"{chunks_sql} AS pieces")
        .selectExpr(key, "header", "inline_outer(pieces)")
    )


def chunk_distinct_files(csv_files: DataFrame, key: str) -> DataFrame:
    """Split files into deduplicated chunks. Deduplication shuffles only the repeated files."""
    duplicate_keys = lookup_table(
        csv_files.groupBy(key).count().filter("count > 1").select(key)
    )
    unique_chunks, duplicate_chunks = (
        split_into_chunks(csv_files.join(duplicate_keys, key, how), key)
        for how in ("anti", "semi")
    )
    chunks = unique_chunks.union(
        duplicate_chunks.dropDuplicates([key, "first_line_no"])
    )
    n_partitions = target_partition_count(csv_files)
    return (
        chunks.repartition(n_partitions, key, "first_line_no")
        if n_partitions
        else chunks
    )


def parse_lines(chunks: DataFrame, key: str) -> DataFrame:
    """Return each non-empty data line's ``line_no``, typed columns, ``fault`` and ``raw_line``."""
    return _parse_chunks(chunks, key).filter("line_no > 1").drop("n_missing_columns")


def check_files(chunks: DataFrame, key: str) -> DataFrame:
    """Count each file's lines by parse error and flag whether training can load it as is."""
    error_counts = (
        F.expr(f"count_if(line_no > 1 AND fault = '{e}') AS n_{e}")
        for e in PARSE_ERRORS
    )
    return (
        _parse_chunks(chunks, key)
        .groupBy(key)
        .agg(
            F.expr("count_if(line_no > 1) AS n_lines"),
            *error_counts,
            F.expr("count_if(line_no > 1 AND fault IS NULL) AS n_good"),
            F.expr("max(n_missing_columns) AS n_missing_columns"),
        )
        .selectExpr(
            "*",
            "n_missing_columns = 0 AND n_lines > 0 AND n_good = n_lines AS loadable",
        )
    )


def parse_features(chunks: DataFrame, key: str) -> DataFrame:
    """Return each non-empty data line's ``line_no``, seven features, ``fault`` and ``raw_line``.

    Features are read directly if the header contains all of them, and otherwise derived from the
    amount and time columns. No other column is parsed. ``fault`` is ``missing_columns`` if the
    header supports neither, and ``bad_line`` for a wrong cell count or an unparseable value.
    """
    types = VALUE_TYPES | FEATURE_SOURCE_TYPES

    def has_columns_sql(columns: Mapping[str, str]) -> str:
        return " AND ".join(
            f"places[{list(types).index(column)}] >= 0" for column in columns
        )

    def error_case_sql(columns: Mapping[str, str]) -> str:
        is_malformed = " OR ".join(
            ["size(cells) != width", *map(_parse_failed_sql, columns)]
        )
        return (
            f"WHEN {has_columns_sql(columns)} THEN if({is_malformed}, 'bad_line', NULL)"
        )

    error_cases = (
        f"{error_case_sql(VALUE_TYPES)} {error_case_sql(FEATURE_SOURCE_TYPES)}"
    )
    lines = _read_lines(chunks, types).selectExpr(
        "*",
        f"CASE {error_cases} ELSE 'missing_columns' END AS fault",
        f"if({has_columns_sql(VALUE_TYPES)}, struct({', '.join(VALUE_TYPES)}), NULL) AS given",
    )
    return with_features(lines.filter("line_no > 1")).selectExpr(
        key,
        "line_no",
        *(
            f"if(given IS NULL, {column}, given.{column}) AS {column}"
            for column in VALUE_TYPES
        ),
        "fault",
        "if(fault IS NULL, NULL, line) AS raw_line",
    )


def write_csv(transactions: DataFrame, path: str) -> None:
    """Write the ten transaction columns to a new CSV directory using the export header names."""
    export_df = transactions.selectExpr(
        *(f"{c} AS `{name}`" for c, name in CSV_HEADERS.items())
    )
    export_df.write.option("timestampNTZFormat", TIME_FORMAT).csv(path, header=True)


def read_clean_csv(
    spark: SparkSession, path: str, required: Sequence[str] = tuple(TRANSACTION_TYPES)
) -> DataFrame:
    """Read CSV files of any size that share one header, such as a prepared split.

    Returns the transaction columns and features present in the header. Nothing is quarantined:
    a missing ``required`` column, a mismatched header or an unparseable value fails the job.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    # Spark names a blank-header column by position, and that name then fails header validation.
    names = [
        "" if name == f"_c{i}" else name
        for i, name in enumerate(reader.csv(path).columns)
    ]
    raw_df = reader.csv(
        path, StructType([StructField(name, StringType()) for name in names])
    )
    raw_df = raw_df.toDF(*(name.strip() or CSV_HEADERS[ROW_KEY] for name in names))
    known_types = TRANSACTION_TYPES | VALUE_TYPES
    types = {
        column: known_types[column]
        for column in known_types
        if _header_name(column) in raw_df.columns
    }
    if missing_columns := [
        _header_name(column) for column in required if column not in types
    ]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    trimmed_df = raw_df.selectExpr(
        *(f"{_null_if_missing_sql(f'trim(`{_header_name(c)}`)')} AS {c}" for c in types)
    )

    def strict_parse_sql(column: str) -> str:
        on_error = f"if({column} IS NULL, NULL, raise_error('unreadable {column}: ' || {column}))"
        return f"coalesce({_read(types[column], column)}, {on_error}) AS {column}"

    return trimmed_df.selectExpr(*map(strict_parse_sql, types))


def _parse_chunks(chunks: DataFrame, key: str) -> DataFrame:
    """Parse the data lines, keeping the header as line 1 so files without data still appear."""
    bad_number = " OR ".join(
        _parse_failed_sql(column) for column in TRANSACTION_TYPES if column != TIME
    )
    checks = ("size(cells) != width", _parse_failed_sql(TIME), bad_number)
    error_cases = " ".join(
        f"WHEN {check} THEN '{name}'" for check, name in zip(checks, PARSE_ERRORS)
    )
    return (
        _read_lines(chunks, TRANSACTION_TYPES)
        .selectExpr("*", f"CASE {error_cases} END AS fault")
        .selectExpr(
            key,
            "line_no",
            *TRANSACTION_TYPES,
            "fault",
            "if(fault IS NULL, NULL, line) AS raw_line",
            "n_missing_columns",
        )
    )


def _read_lines(chunks: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return each line's ``cells``, plus each column's index in ``places``, text and value."""
    headers_sql = f"transform({_split_cells_sql('header')}, cell -> if(cell = '', '{CSV_HEADERS[ROW_KEY]}', cell))"
    expected_headers = ", ".join(f"'{_header_name(column)}'" for column in types)
    indices_sql = f"transform(array({expected_headers}), name -> int(array_position(headings, name)) - 1)"
    lines = (
        chunks.selectExpr("*", f"if(header = '', array(), {headers_sql}) AS headings")
        .selectExpr("*", "size(headings) AS width", f"{indices_sql} AS places")
        .selectExpr(
            "*", "size(filter(places, place -> place < 0)) AS n_missing_columns"
        )
        .selectExpr("*", "posexplode_outer(lines) AS (offset, line)")
        .selectExpr("*", "first_line_no + offset AS line_no")
        .filter("line_no = 1 OR line != ''")
    )
    text_cols = {column: f"{column}_text" for column in types}
    cell_exprs = (
        _null_if_missing_sql(f"get(cells, places[{i}])") for i in range(len(text_cols))
    )
    return (
        lines.selectExpr("*", f"{_split_cells_sql('line')} AS cells")
        .selectExpr(
            "*",
            *(
                f"{cell} AS {text}"
                for cell, text in zip(cell_exprs, text_cols.values())
            ),
        )
        .selectExpr(
            "*", *(f"{_read(types[c], text)} AS {c}" for c, text in text_cols.items())
        )
    )


def _header_name(column: str) -> str:
    return CSV_HEADERS.get(column, column.upper())


def _parse_failed_sql(column: str) -> str:
    return f"({column} IS NULL AND {column}_text IS NOT NULL)"


def _split_cells_sql(line: str) -> str:
    """Build SQL that splits a line into cells, stripping padding and outer quotes.

    No valid header name or value contains a quote, so inner quotes need no unescaping.
    """
    matches = f"regexp_extract_all({line} || ',', '{CELL_PATTERN}', 1)"
    unquoted = """trim(if(trim(cell) LIKE '"%"', substr(trim(cell), 2, len(trim(cell)) - 2), cell))"""
    needs_regex = " OR ".join(
        f"contains(',' || {line} || ',', '{token}')" for token in ('"', ", ", " ,")
    )
    return f"if({needs_regex}, transform({matches}, cell -> {unquoted}), split({line}, ','))"


def _null_if_missing_sql(text: str) -> str:
    return f"if({text} IN ('', 'NaN'), NULL, {text})"


def _read(sql_type: str, text: str) -> str:
    if sql_type == "timestamp_ntz":
        return parse_timestamp_ntz(text)
    return (
        parse_decimal(text) if sql_type == "double" else parse_integer(text, sql_type)
    )
