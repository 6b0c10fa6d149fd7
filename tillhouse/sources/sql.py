"""DuckDB SQL reference implementation of the CSV export load, used to verify results in tests."""

from tillhouse.schemas import RAW_COLUMNS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RAW_COLUMNS_SQL = ", ".join(
    f"('{table}', {list(columns)})" for table, columns in RAW_COLUMNS.items()
)

CSV_EXTRACT_LOAD = f"""
    WITH stripped AS (
        SELECT file_path, line_no, 'raw_' || split_part(file_path, '/', 1) AS table_name,
               regexp_replace(if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:],
                                 line_text), '\\r$', '') AS body
        FROM csv_lines),
    parsed AS (
        SELECT *, if(regexp_full_match(body, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'),
                     [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(body || ',', '{_FIELD_PATTERN},', 1)], NULL) AS fields
        FROM stripped WHERE body <> '')
    SELECT l.file_path, l.line_no, l.table_name,
           CASE WHEN h.fields IS NULL THEN 'no_header' WHEN l.fields IS NULL THEN 'bad_quoting'
                WHEN len(l.fields) <> len(h.fields) THEN 'bad_field_count'
                ELSE 'loaded' END AS outcome,
           if(len(l.fields) = len(h.fields),
              [coalesce(l.fields[list_position(h.fields, c)], '') FOR c IN wanted],
              NULL) AS field_values
    FROM parsed l
    JOIN (VALUES {_RAW_COLUMNS_SQL}) layouts(table_name, wanted) ON layouts.table_name = l.table_name
    LEFT JOIN (FROM parsed WHERE line_no = 1) h ON h.file_path = l.file_path
    WHERE l.line_no <> 1"""
