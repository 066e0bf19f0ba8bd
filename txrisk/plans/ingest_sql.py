"""DuckDB reference queries for the exact results of the ``ingest`` jobs that read CSV text."""

from txrisk.plans.shared_sql import parse_integer_sql, parse_number_sql
from txrisk.schema import ROW_KEY, TIME, TRANSACTION_TYPES


def _column_position(column: str) -> str:
    if column == ROW_KEY:
        return (
            "least(list_position(headings, ''), list_position(headings, 'Unnamed: 0'))"
        )
    return f"list_position(headings, '{column.upper()}')"


def _parse_value(column: str, sql_type: str) -> str:
    raw_col = f"{column}_text"
    if column == TIME:
        pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        return f"if(regexp_full_match({raw_col}, '{pattern}'), try_cast({raw_col} AS TIMESTAMP), NULL)"
    return (
        parse_number_sql(raw_col)
        if sql_type == "double"
        else parse_integer_sql(raw_col, sql_type)
    )


_COLUMNS = ", ".join(
    f"nullif(nullif(cells[{_column_position(c)}], ''), 'NaN') AS {c}_text, {_parse_value(c, sql_type)} AS {c}"
    for c, sql_type in TRANSACTION_TYPES.items()
)
_PARSE_FAILED = {c: f"{c} IS NULL AND {c}_text IS NOT NULL" for c in TRANSACTION_TYPES}

_LINES = rf"""
texts AS (
    SELECT DISTINCT file_id,
        regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM tx_csv_files
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1),
        lambda cell: trim(regexp_replace(trim(cell, ' '), '^"(.*)"$', '\1'), ' ')) AS cells
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
),
headers AS (SELECT file_id, if(line = '', [], cells) AS headings FROM split WHERE line_no = 1),
parsed AS (
    SELECT file_id, line_no, {_COLUMNS},
        CASE WHEN len(cells) != len(headings) THEN 'width' WHEN {_PARSE_FAILED[TIME]} THEN 'time'
            WHEN {" OR ".join(_PARSE_FAILED.values())} THEN 'number' ELSE 'none' END AS fault
    FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND line != ''
)"""

READ_TRANSACTION_CSV = f"""
WITH {_LINES}
SELECT file_id, line_no, {", ".join(TRANSACTION_TYPES)} FROM parsed WHERE fault = 'none'"""

CHECK_CSV_FILES = f"""
WITH {_LINES}
SELECT file_id, count(fault) AS n_lines, count(*) FILTER (fault = 'width') AS n_wrong_width,
    count(*) FILTER (fault = 'time') AS n_bad_time,
    count(*) FILTER (fault = 'number') AS n_bad_number, count(*) FILTER (fault = 'none') AS n_good,
    (10 - list_count([{", ".join(map(_column_position, TRANSACTION_TYPES))}]))::INT AS n_missing_columns,
    n_missing_columns = 0 AND n_lines > 0 AND n_good = n_lines AS loadable
FROM headers LEFT JOIN parsed USING (file_id) GROUP BY file_id, headings"""
