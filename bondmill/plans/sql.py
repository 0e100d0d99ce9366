"""SQL fragments shared by the DuckDB queries that compute expected results.

The queries read views named after the input tables. They deliberately use simple window functions
and pairwise joins, so that they share as little logic as possible with the Spark plans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from bondmill.model import CUSTOMERS, ENTITIES, Entity


def trim(text: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def clean(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def iso_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({trim(text)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {trim(text)} >= '0001' THEN TRY_CAST({trim(text)} AS DATE) END"""


def month(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


def month_range(start: str, end: str) -> str:
    """Build a subquery with one ``mes`` per month from ``start`` through ``end``."""
    return f"(SELECT unnest(generate_series({month(start)}, {end}, INTERVAL 1 MONTH))::DATE AS mes)"


def cast_money(amount: str) -> str:
    return f"({amount})::DECIMAL(22,2)"


def union_all_sql(
    build_query: Callable[[Entity], str], entities: Iterable[Entity] = ENTITIES
) -> str:
    return "\nUNION ALL\n".join(f"({build_query(entity)})" for entity in entities)


def parent_id(entity: Entity) -> str:
    return entity.parent_key or "NULL::BIGINT"


def is_storable(entity: Entity) -> str:
    return f"(id IS NOT NULL AND coalesce(abs({entity.amount}) < 10000000000, true))"


def typed_columns(entity: Entity, text: Callable[[str], str] = clean) -> str:
    """Build a select list that casts raw columns to their warehouse types."""
    exprs = {
        name: text(name) if dtype == "string" else name
        for name, dtype in entity.file_layout.items()
    }
    exprs[entity.date] = iso_date(entity.date)
    exprs[entity.amount] = f"TRY_CAST({entity.amount} AS DECIMAL(12,2))"
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


def deduplicated_records(entity: Entity, text: Callable[[str], str] = clean) -> str:
    """Build a subquery that deduplicates raw records by id, keeping the first storable one."""
    return f"""(
        SELECT linha, {typed_columns(entity, text)} FROM raw_{entity.name} WHERE {is_storable(entity)}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY linha) = 1)"""


def bi_table(entity: Entity) -> str:
    return deduplicated_records(entity, text=lambda name: f"nullif({name}, '')")


def rejection_reason_sql(entity: Entity, cte_prefix: str) -> str:
    """Build an expression for a record's first failed rule. ``cte_prefix`` selects the parent CTE."""
    too_long = f"length({trim('estado')}) > 2" if entity is CUSTOMERS else "false"
    is_orphan = "false"
    if entity.parent:
        key = entity.parent_key
        is_orphan = f"{key} IS NOT NULL AND {key} NOT IN (SELECT id FROM {cte_prefix}_{entity.parent.name})"
    return f"""CASE WHEN id IS NULL THEN 'null_id' WHEN {too_long} THEN 'too_long'
        WHEN NOT {is_storable(entity)} THEN 'overflow' WHEN {is_orphan} THEN 'unknown_parent' END"""


def loaded(entities: Iterable[Entity] = ENTITIES, truncate: bool = False) -> str:
    """Build the CTEs ``checked_<entity>`` and ``loaded_<entity>`` for the warehouse after a load."""
    ctes = []
    for entity in entities:
        columns = ", ".join(entity.stored_layout)
        stored = f"(SELECT * FROM {entity.table} WHERE NOT {truncate})"
        ctes.append(f"""
            checked_{entity.name} AS (
                SELECT *, {rejection_reason_sql(entity, 'loaded')} AS reason FROM raw_{entity.name}),
            loaded_{entity.name} AS (
                SELECT {columns}, NULL::BIGINT AS source_linha FROM {stored}
                UNION ALL
                SELECT {columns}, linha FROM (
                    SELECT linha, {typed_columns(entity)} FROM checked_{entity.name}
                    WHERE reason IS NULL AND id NOT IN (SELECT id FROM {stored})
                    QUALIFY row_number() OVER (PARTITION BY id ORDER BY linha) = 1))""")
    return ",".join(ctes)


def two_load_ctes(hold_orphans: bool = False) -> str:
    """Build CTEs ``checked<run>_<entity>``, ``new<run>_...`` and ``after<run>_...`` for runs 1 and 2."""
    ctes = [
        f"after0_{e.name} AS (SELECT *, 0 AS delivery FROM {e.table})" for e in ENTITIES
    ]
    for run, prefix in ((1, "raw"), (2, "raw2")):
        for entity in ENTITIES:
            name = entity.name
            source_sql = f"SELECT *, {run} AS delivery FROM {prefix}_{entity.name}"
            if hold_orphans and run == 2:
                source_sql += f""" UNION ALL
                    SELECT * EXCLUDE (reason) FROM checked1_{name} WHERE reason = 'unknown_parent'"""
            ctes.append(
                f"""
                checked{run}_{name} AS MATERIALIZED (
                    SELECT *, {rejection_reason_sql(entity, f'after{run}')} AS reason FROM ({source_sql})),
                new{run}_{name} AS MATERIALIZED (
                    SELECT delivery, linha, {typed_columns(entity)} FROM checked{run}_{name}
                    WHERE reason IS NULL AND id NOT IN (SELECT id FROM after{run - 1}_{name})
                    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery, linha) = 1),
                after{run}_{name} AS MATERIALIZED (
                    SELECT * FROM after{run - 1}_{name} UNION ALL BY NAME SELECT * FROM new{run}_{name})"""
            )
    return ",".join(ctes)


OBSERVATIONS = r"""(
    SELECT resposta_id, element_no::INT AS element_no, serie,
        try_strptime(element ->> 'data', '%d/%m/%Y')::DATE AS data,
        TRY_CAST(element ->> 'valor' AS DOUBLE) AS valor
    FROM (
        SELECT resposta_id, serie, unnest(elements) AS element,
            generate_subscripts(elements, 1) AS element_no
        FROM (
            SELECT *, json_extract(CASE WHEN json_valid(corpo) THEN corpo END, '$[*]') AS elements
            FROM (SELECT DISTINCT * FROM serie_respostas WHERE http_status BETWEEN 200 AND 399)))
    WHERE regexp_full_match(element ->> 'data', '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        AND year(try_strptime(element ->> 'data', '%d/%m/%Y')) >= 1
        AND (json_type(element, '$.valor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(element ->> 'valor', '-?[0-9]+(\.[0-9]+)?')))"""

CURRENT_SERIES = f"""(
    SELECT * FROM {OBSERVATIONS}
    QUALIFY row_number() OVER (PARTITION BY serie, data ORDER BY resposta_id DESC, element_no) = 1)"""

LIVE_CDI = f"""(
    WITH served AS (SELECT data, valor AS cdi_aa FROM {CURRENT_SERIES} WHERE serie = 12)
    SELECT * FROM served
    UNION ALL SELECT data, cdi_aa FROM cache_cdi WHERE NOT EXISTS (SELECT * FROM served))"""


def rate_by_month(rates: str, column: str) -> str:
    """Build a subquery with the first valid ``rate`` of each month."""
    return f"""(
        SELECT {month('data')} AS mes, {column} AS rate FROM {rates}
        WHERE {column} > -100 AND {column} < 1000
        QUALIFY row_number() OVER (PARTITION BY {month('data')} ORDER BY data, {column}) = 1)"""


def estimated_yield(rates: str) -> str:
    """Build the yield expression for a row that was left-joined to the monthly ``rates``."""
    return f"""CASE WHEN EXISTS (SELECT * FROM {rates})
        THEN coalesce(round(rate::VARCHAR::DECIMAL(30,20) * 0.01, 6), 0)::DECIMAL(10,6) END"""
