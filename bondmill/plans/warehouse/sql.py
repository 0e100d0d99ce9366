"""Expected results of the warehouse queries, as DuckDB SQL."""

from bondmill.model import CONTRACTS, CUSTOMERS, ENTITIES, FACTS, PAYOUTS, Entity
from bondmill.plans.sql import (
    LIVE_CDI,
    clean,
    union_all_sql,
    estimated_yield,
    deduplicated_records,
    is_storable,
    loaded,
    two_load_ctes,
    cast_money,
    month,
    parent_id,
    rate_by_month,
    typed_columns,
)

WAREHOUSE_LOAD_SQL = f"WITH {loaded()}" + union_all_sql(lambda e: f"""
    SELECT '{e.name}' AS entity, id, {parent_id(e)} AS parent_id, {e.date} AS ref_date,
        {e.amount} AS amount, source_linha IS NOT NULL AS inserted
    FROM loaded_{e.name}""")

_ATTEMPT_METRICS = union_all_sql(lambda e: f"""
    SELECT '{e.name}' AS entity, count(*) AS offered,
        count(*) FILTER (reason <> 'unknown_parent'
            OR reason = 'unknown_parent' AND id NOT IN (SELECT id FROM {e.table})) AS violations,
        (SELECT count(*) FROM {e.table}) AS rows_before,
        (SELECT coalesce(sum({e.amount}), 0) FROM {e.table}) AS total_before,
        (SELECT count(*) FROM loaded_{e.name}) AS rows_after,
        (SELECT coalesce(sum({e.amount}), 0) FROM loaded_{e.name}) AS total_after
    FROM checked_{e.name}""")

WAREHOUSE_LOAD_ATOMIC_SQL = f"""
WITH {loaded()},
figures AS (SELECT *, sum(violations) OVER () = 0 AS is_clean FROM ({_ATTEMPT_METRICS}))
SELECT 1 AS attempt, entity, offered, violations, is_clean AS committed,
    if(is_clean, rows_after, rows_before) AS row_count,
    {cast_money('if(is_clean, total_after, total_before)')} AS amount_total
FROM figures
UNION ALL
SELECT 2, entity, offered - violations, 0, true, rows_after, {cast_money('total_after')} FROM figures
"""

WAREHOUSE_TRUNCATE_RELOAD_SQL = f"WITH {loaded(truncate=True)}" + union_all_sql(
    lambda e: f"""
    SELECT '{e.name}' AS entity, {month(e.date)} AS mes, count(*) AS row_count,
        {cast_money(f'sum({e.amount})')} AS amount_total
    FROM loaded_{e.name} GROUP BY mes"""
)

WAREHOUSE_LOAD_WITH_YIELD_SQL = f"""
WITH {loaded((CUSTOMERS, CONTRACTS))}, rates AS {rate_by_month(LIVE_CDI, 'cdi_aa')}
SELECT id, cliente_id, valor_mensal, data_inicio, status, tipo_titulo,
    CASE WHEN source_linha IS NOT NULL THEN {estimated_yield('rates')} END AS rentabilidade_estim
FROM loaded_contratos LEFT JOIN rates ON mes = {month('data_inicio')}
"""

WAREHOUSE_LOAD_AND_REPORT_SQL = f"""
WITH {loaded((CUSTOMERS, CONTRACTS))}
SELECT indicador, {cast_money('earlier')} AS value_before, {cast_money('later')} AS value_after
FROM (VALUES
    ('Clientes Cadastrados',
        (SELECT count(*) FROM dim_cliente), (SELECT count(*) FROM loaded_clientes)),
    ('Contratos Totais',
        (SELECT count(*) FROM fact_contrato), (SELECT count(*) FROM loaded_contratos)),
    ('Contratos Ativos',
        (SELECT count(*) FROM fact_contrato WHERE status = 'ATIVO'),
        (SELECT count(*) FROM loaded_contratos WHERE status = 'ATIVO')),
    ('Total Contribuído (R$)',
        (SELECT coalesce(sum(valor_mensal), 0) FROM fact_contrato),
        (SELECT coalesce(sum(valor_mensal), 0) FROM loaded_contratos))
) AS figures(indicador, earlier, later)
"""

LOAD_QUARANTINE_SUMMARY_SQL = f"WITH {loaded()}" + union_all_sql(lambda e: f"""
    SELECT '{e.name}' AS entity, reason, count(*) AS records, min(linha) AS first_linha,
        max(linha) AS last_linha
    FROM checked_{e.name} WHERE reason IS NOT NULL GROUP BY reason""")

CUSTOMER_INSERT_IF_ABSENT_SQL = (
    f"WITH {loaded([CUSTOMERS])} SELECT * FROM loaded_clientes"
)

MONTHLY_CONTRIBUTIONS_SQL = f"""
SELECT {month('data_inicio')} AS mes, {cast_money('sum(valor_mensal)')} AS total_mensal
FROM fact_contrato GROUP BY mes
"""

KPI_INCREMENTAL_REFRESH_SQL = f"""
SELECT {month('data_inicio')} AS mes,
    {cast_money('sum(valor_mensal) FILTER (NOT is_added)')} AS total_before,
    count(*) FILTER (is_added) AS added, {cast_money('sum(valor_mensal)')} AS total_mensal
FROM (
    SELECT data_inicio, valor_mensal, false AS is_added FROM fact_contrato
    UNION ALL
    SELECT data_inicio, valor_mensal, true FROM {deduplicated_records(CONTRACTS)}
    WHERE id NOT IN (SELECT id FROM fact_contrato))
GROUP BY mes
"""

CONTRACT_MERGE_LATEST_SQL = f"""
WITH latest AS (
    SELECT {typed_columns(CONTRACTS)} FROM raw_contratos WHERE {is_storable(CONTRACTS)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY enviado_em DESC, linha DESC) = 1),
equal AS (SELECT * FROM latest INTERSECT SELECT * FROM fact_contrato)
SELECT *, CASE WHEN id IN (SELECT id FROM equal) THEN 'unchanged'
    WHEN id IN (SELECT id FROM fact_contrato) THEN 'updated' ELSE 'inserted' END AS outcome
FROM latest
UNION ALL
SELECT *, 'unchanged' FROM fact_contrato WHERE id NOT IN (SELECT id FROM latest)
"""

CONTRACT_STATUS_HISTORY_SQL = f"""
WITH sent AS (
    SELECT id, upper({clean('status')}) AS status, enviado_em,
        row_number() OVER (PARTITION BY id ORDER BY enviado_em, linha) AS place
    FROM raw_contratos WHERE id IS NOT NULL AND {clean('status')} IS NOT NULL),
runs AS (
    SELECT id, status, min(place) AS place, min(enviado_em)::DATE AS valid_from, count(*) AS records
    FROM (SELECT *, place - row_number() OVER (PARTITION BY id, status ORDER BY place) AS run FROM sent)
    GROUP BY id, status, run)
SELECT id, (row_number() OVER in_order)::INT AS period_no, status, valid_from,
    lead(valid_from) OVER in_order AS valid_to, records
FROM runs WINDOW in_order AS (PARTITION BY id ORDER BY place)
"""

_ACCEPTED_CTES = ",".join(
    f"""
    taken_{e.name} AS (
        SELECT id, {parent_id(e)} AS parent_id, enviado_em::DATE AS sent_day FROM raw_{e.name}
        WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM {e.table})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY linha) = 1)"""
    for e in ENTITIES
)
_SCHEDULED_CTES = ",".join(
    f"""
    scheduled_{e.name} AS (
        SELECT child.id, child.sent_day,
            CASE WHEN child.parent_id IS NULL OR child.parent_id IN (SELECT id FROM {e.parent.table})
                THEN child.sent_day
            WHEN parent.load_day IS NOT NULL THEN greatest(child.sent_day, parent.load_day)
            END AS load_day
        FROM taken_{e.name} AS child
        LEFT JOIN scheduled_{e.parent.name} AS parent ON parent.id = child.parent_id)"""
    for e in (CONTRACTS, *PAYOUTS)
)

LATE_PARENT_REPLAY_SQL = f"""
WITH {_ACCEPTED_CTES}, scheduled_clientes AS (SELECT id, sent_day AS load_day FROM taken_clientes), {_SCHEDULED_CTES}
""" + union_all_sql(
    lambda e: f"""
    SELECT '{e.name}' AS entity, *, (load_day - sent_day)::INT AS waited_days FROM scheduled_{e.name}""",
    FACTS,
)


def _run_outcomes_sql(run: int, entity: Entity) -> str:
    return f"""
    SELECT {run} AS run_no, '{entity.name}' AS entity, delivery, linha, id, {parent_id(entity)} AS parent_id,
        {entity.date} AS ref_date, {entity.amount} AS amount, outcome
    FROM (
        SELECT *, if(delivery = {run}, 'loaded', 'released') AS outcome FROM new{run}_{entity.name}
        UNION ALL
        SELECT delivery, linha, {typed_columns(entity)}, 'held' FROM checked{run}_{entity.name}
        WHERE reason = 'unknown_parent' AND id NOT IN (SELECT id FROM after{run}_{entity.name}))"""


HELD_RECORDS_LOAD_SQL = f"WITH {two_load_ctes(hold_orphans=True)}" + union_all_sql(
    lambda e: f"{_run_outcomes_sql(1, e)} UNION ALL {_run_outcomes_sql(2, e)}"
)

QUARANTINE_FOLLOW_UP_SQL = f"WITH {two_load_ctes()}" + union_all_sql(lambda e: f"""
    SELECT r.delivery, '{e.name}' AS entity, r.linha, id, reason, w.delivery AS id_loaded_in
    FROM (SELECT * FROM checked1_{e.name} UNION ALL SELECT * FROM checked2_{e.name}) AS r
    LEFT JOIN after2_{e.name} AS w USING (id)
    WHERE reason IS NOT NULL""")


def _column_stats_sql(run: int) -> str:
    kpi_sql = f"""SELECT {month('data_inicio')} AS mes, sum(valor_mensal) AS total_mensal
        FROM after{run}_contratos GROUP BY 1"""
    table_specs = [
        (e.table, f"SELECT * FROM after{run}_{e.name}", e.stored_layout, e.amount)
        for e in ENTITIES
    ]
    table_specs.append(
        ("kpi_contribuicoes_mensais", kpi_sql, ["mes", "total_mensal"], "total_mensal")
    )
    yield_sql = f"SELECT NULL AS rentabilidade_estim FROM after{run}_contratos"
    table_specs.append((CONTRACTS.table, yield_sql, ["rentabilidade_estim"], None))
    return " UNION ALL ".join(
        f"""
        SELECT {run} AS run_no, '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count({name}) AS filled, {cast_money(f'sum({name})' if name == amount else 'NULL')} AS amount_total
        FROM ({subquery})"""
        for table, subquery, columns, amount in table_specs
        for name in columns
    )


WAREHOUSE_SQL_TABLES_SQL = (
    f"WITH {two_load_ctes()} {_column_stats_sql(1)} UNION ALL {_column_stats_sql(2)}"
)

LOAD_WITH_RATE_FILES_SQL = f"""
WITH {two_load_ctes()},
rates1 AS {rate_by_month('cache_cdi', 'cdi_aa')},
rates2 AS {rate_by_month(LIVE_CDI, 'cdi_aa')}
""" + " UNION ALL ".join(
    f"""
    SELECT id, delivery, data_inicio, {estimated_yield(f'rates{run}')} AS rentabilidade_estim
    FROM new{run}_contratos LEFT JOIN rates{run} ON mes = {month('data_inicio')}"""
    for run in (1, 2)
)
