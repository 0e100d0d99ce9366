"""Expected results of the branch file queries, as DuckDB SQL."""

from bondmill.model import CUSTOMERS, ENTITIES, FACTS, Entity
from bondmill.plans.bi.schema import get_bi_column_name
from bondmill.plans.sql import clean, union_all_sql, iso_date

_PARSED_FILES_CTE = r"""
WITH lines AS (
    SELECT arquivo_id, nome_arquivo, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(conteudo, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line <> '') AS lines
    FROM arquivos_csv),
files AS (
    SELECT arquivo_id, nome_arquivo, coalesce(grid[1], []) AS header, grid[2:] AS body
    FROM (
        SELECT *, list_transform(lines, lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))) AS grid
        FROM lines)),
records AS (
    SELECT * FROM (
        SELECT arquivo_id, nome_arquivo, header, generate_subscripts(body, 1)::INT AS record_no,
            unnest(body) AS fields
        FROM files)
    WHERE len(fields) = len(header))
"""


def _typed_field_sql(entity: Entity, name: str) -> str:
    data_type = entity.stored_layout[name]
    positions = f"list_position(header, '{name}'), list_position(header, '{get_bi_column_name(entity, name)}')"
    text = clean(f"fields[coalesce({positions})]")
    if data_type in ("string", "date"):
        return iso_date(text) if data_type == "date" else text
    pattern = "-?[0-9]+([.][0-9]+)?" if name == entity.amount else "-?[0-9]+"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {data_type}) END"


CUSTOMER_FILES_INGEST_SQL = f"""{_PARSED_FILES_CTE}
SELECT arquivo_id, record_no,
    {', '.join(f'{_typed_field_sql(CUSTOMERS, name)} AS {name}' for name in CUSTOMERS.stored_layout)}
FROM records WHERE nome_arquivo = 'clientes.csv' AND list_has_any(header, {list(CUSTOMERS.stored_layout)})
"""

FACT_FILES_INGEST_SQL = _PARSED_FILES_CTE + union_all_sql(
    lambda e: f"""
    SELECT arquivo_id, record_no, '{e.name}' AS entity, {_typed_field_sql(e, 'id')} AS id,
        {_typed_field_sql(e, e.parent_key)} AS parent_id, {_typed_field_sql(e, e.date)} AS ref_date,
        {_typed_field_sql(e, e.amount)} AS amount
    FROM records WHERE nome_arquivo = '{e.file_name}' AND list_contains(header, 'id')""",
    FACTS,
)

CSV_TYPE_INFERENCE_SQL = f"""{_PARSED_FILES_CTE},
cells AS (
    SELECT arquivo_id, named.nome_arquivo, column_name,
        {clean('fields[list_position(header, column_name)]')} AS cell
    FROM (SELECT arquivo_id, nome_arquivo, unnest(list_distinct(header)) AS column_name FROM files) AS named
    LEFT JOIN records USING (arquivo_id)),
typed AS (
    SELECT nome_arquivo, column_name, count(cell) AS filled,
        CASE WHEN filled = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type
    FROM cells GROUP BY arquivo_id, nome_arquivo, column_name)
SELECT nome_arquivo, column_name, inferred_type, count(*) AS files, sum(filled)::BIGINT AS filled_fields
FROM typed GROUP BY ALL
"""

_EXPECTED_COLUMN_CASES = " ".join(
    f"WHEN '{e.file_name}' THEN {list(e.stored_layout)}" for e in ENTITIES
)


def _column_difference_sql(left: str, right: str) -> str:
    names = f"list_filter({left}, lambda name: NOT list_contains({right}, name))"
    return f"coalesce(array_to_string(list_sort(list_distinct({names})), '|'), '')"


CSV_HEADER_DRIFT_SQL = f"""{_PARSED_FILES_CTE}
SELECT arquivo_id, {_column_difference_sql('expected', 'header')} AS missing_columns,
    {_column_difference_sql('header', 'expected')} AS unknown_columns,
    list_has_any(header, expected) AS loadable, len(body) AS records,
    len(list_filter(body, lambda fields: len(fields) <> len(header))) AS ragged_records
FROM (SELECT *, CASE nome_arquivo {_EXPECTED_COLUMN_CASES} ELSE [] END AS expected FROM files)
"""
