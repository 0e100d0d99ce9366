"""DuckDB reference SQL that computes the expected results of the BI queries."""

from bondmill.model import (
    CONTRACTS,
    CUSTOMERS,
    ENTITIES,
    FACTS,
    PAYOUTS,
    PRIZES,
    REDEMPTIONS,
)
from bondmill.plans.sql import bi_table, union_all_sql, cast_money, month, month_range


def _portfolio_sql(
    customers: str, contracts: str, prizes: str, redemptions: str
) -> str:
    return f"""(
        SELECT k.id, k.cliente_id, k.valor_mensal, k.data_inicio, upper(k.status) AS status,
            upper(k.tipo_titulo) AS tipo_titulo, upper(c.estado) AS estado, c.faixa_etaria,
            (SELECT sum(valor) FROM {prizes} AS p WHERE p.contrato_id = k.id) AS prizes,
            EXISTS (SELECT * FROM {redemptions} AS r WHERE r.contrato_id = k.id) AS is_redeemed
        FROM {contracts} AS k LEFT JOIN {customers} AS c ON c.id = k.cliente_id)"""


def _measures_sql(predicate: str = "id IS NOT NULL") -> str:
    return f"""
        count(*) FILTER ({predicate}) AS contratos,
        count(*) FILTER (status = 'ATIVO') AS titulos_ativos,
        count(*) FILTER (status IN ('CANCELADO', 'RESGATADO')) AS titulos_encerrados,
        (sum(valor_mensal) FILTER ({predicate}))::DECIMAL(22,2) AS valor_total,
        (sum(valor_mensal) FILTER (status = 'ATIVO'))::DECIMAL(22,2) AS valor_total_ativo,
        valor_total::DOUBLE / nullif(contratos, 0) AS valor_medio,
        (sum(prizes) FILTER ({predicate}))::DECIMAL(22,2) AS premios_pagos,
        coalesce(count(*) FILTER (is_redeemed AND {predicate}) / nullif(contratos, 0), 0) AS taxa_resgate"""


def _date_range_sql(start_date: str) -> str:
    return f"(SELECT unnest(generate_series({start_date}, DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS dt)"


def _min_date_sql(dates_query: str) -> str:
    return f"(SELECT coalesce(min(day), DATE '2018-01-01') FROM ({dates_query}))"


_STORED_PORTFOLIO = _portfolio_sql(*(entity.table for entity in ENTITIES))
_MIN_STORED_DATE = _min_date_sql(
    union_all_sql(lambda e: f"SELECT {e.date} AS day FROM {e.table}", FACTS)
)
_MIN_BI_DATE = _min_date_sql(
    union_all_sql(lambda e: f"SELECT {e.date} AS day FROM {bi_table(e)}", FACTS)
)

BI_REFRESH_SQL = f"""
SELECT 'dim_calendario' AS view_name, {month('dt')} AS mes, count(*) AS row_count,
    {cast_money('NULL')} AS amount_total
FROM {_date_range_sql(_MIN_BI_DATE)} GROUP BY mes
UNION ALL
""" + union_all_sql(
    lambda e: f"""
    SELECT '{e.table}', {month(e.date)} AS mes, count(*), {cast_money(f'sum({e.amount})')}
    FROM {bi_table(e)} GROUP BY mes"""
)

BI_DASHBOARD_REFRESH_SQL = f"""
SELECT estado, {_measures_sql()}
FROM {_portfolio_sql(bi_table(CUSTOMERS), bi_table(CONTRACTS), bi_table(PRIZES), bi_table(REDEMPTIONS))}
GROUP BY estado
"""

BI_PAYOUT_VIEWS_SQL = union_all_sql(
    lambda e: f"""
    SELECT '{e.table}' AS view_name, contrato_id, {e.date} AS ref_date, valor AS amount
    FROM {bi_table(e)}""",
    PAYOUTS,
)

BI_STAR_EXTRACT_SQL = """
SELECT k.id AS contrato_id, cliente_id, k.data_inicio, valor_mensal AS valor, status, tipo_titulo,
    nome, estado, faixa_etaria, strftime(dt, '%Y-%m') AS ano_mes, quarter(dt)::INT AS trimestre,
    isodow(dt) >= 6 AS eh_fim_de_semana
FROM (SELECT *, if(data_inicio <= DATE '2025-12-31', data_inicio, NULL) AS dt FROM fact_contrato) AS k
LEFT JOIN dim_cliente AS c ON c.id = k.cliente_id
"""

CUSTOMER_CSV_EXPORT_SQL = (
    f"SELECT id AS cliente_id, * EXCLUDE (id, linha) FROM {bi_table(CUSTOMERS)}"
)

CALENDAR_EXTEND_SQL = f"""
SELECT dt, year(dt)::INT AS ano, month(dt)::INT AS mes_num, day(dt)::INT AS dia,
    quarter(dt)::INT AS trimestre, week(dt)::INT AS semana_ano, isodow(dt) >= 6 AS eh_fim_de_semana,
    {month('dt')} AS primeiro_dia_mes, last_day(dt) AS ultimo_dia_mes, strftime(dt, '%Y-%m') AS ano_mes,
    strftime(dt, '%b') AS mes_abrev, if(dt <= DATE '2025-12-31', 1, 2) AS added_in
FROM {_date_range_sql(_MIN_STORED_DATE)}
"""

MEASURES_OVERALL_SQL = f"SELECT {_measures_sql()} FROM {_STORED_PORTFOLIO}"

MEASURES_BY_STATUS_SQL = f"""
WITH portfolio AS {_STORED_PORTFOLIO}
SELECT * RENAME (row_type AS tipo_titulo, row_status AS status) FROM (
    SELECT row_type, row_status, {_measures_sql('status IS NOT DISTINCT FROM row_status')}
    FROM (SELECT DISTINCT tipo_titulo AS row_type, status AS row_status FROM portfolio)
    JOIN portfolio ON tipo_titulo IS NOT DISTINCT FROM row_type
    GROUP BY row_type, row_status)
"""

MEASURES_BY_MONTH_SQL = f"""
WITH started AS (
    SELECT mes, {_measures_sql()}
    FROM {month_range(_MIN_STORED_DATE, "DATE '2025-12-01'")}
    LEFT JOIN {_STORED_PORTFOLIO} ON mes = {month('data_inicio')} GROUP BY mes)
SELECT strftime(mes, '%Y-%m') AS ano_mes, * EXCLUDE (mes, premios_pagos, taxa_resgate),
    (SELECT {cast_money('sum(valor)')} FROM fact_premio
        WHERE {month('data_premio')} = mes AND contrato_id IN (SELECT id FROM fact_contrato)
    ) AS premios_pagos,
    coalesce((SELECT count(DISTINCT contrato_id) FROM fact_resgate
        WHERE {month('data_resgate')} = mes AND contrato_id IN (SELECT id FROM fact_contrato)
    ) / nullif(contratos, 0), 0) AS taxa_resgate
FROM started
"""

MEASURES_SLICED_SQL = f"""
SELECT faixa_etaria, {_measures_sql("status IN ('RESGATADO', 'CANCELADO')")}
FROM {_STORED_PORTFOLIO} WHERE estado IN ('SP', 'RJ', 'MG') AND year(data_inicio) IN (2022, 2023)
GROUP BY faixa_etaria
"""

MEASURES_CUBE_SQL = f"""
SELECT grouping(estado, faixa_etaria, tipo_titulo)::INT AS rolled_up, estado, faixa_etaria, tipo_titulo,
    {_measures_sql()}
FROM (SELECT * REPLACE (upper(faixa_etaria) AS faixa_etaria) FROM {_STORED_PORTFOLIO})
GROUP BY CUBE (estado, faixa_etaria, tipo_titulo) HAVING count(*) > 0
"""

CUSTOMER_PORTFOLIO_SQL = f"""
WITH portfolio AS {_STORED_PORTFOLIO},
favourite AS (
    SELECT cliente_id, tipo_titulo AS main_type FROM portfolio WHERE tipo_titulo IS NOT NULL
    GROUP BY cliente_id, tipo_titulo
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY count(*) DESC, tipo_titulo) = 1)
SELECT cliente_id, {_measures_sql()}, max(data_inicio) AS last_start, main_type
FROM (SELECT id AS cliente_id FROM dim_cliente)
LEFT JOIN portfolio USING (cliente_id) LEFT JOIN favourite USING (cliente_id)
GROUP BY cliente_id, main_type
"""
