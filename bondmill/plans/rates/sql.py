"""DuckDB reference queries that produce the expected results of the rate queries."""

from bondmill.plans.sql import (
    CURRENT_SERIES,
    OBSERVATIONS,
    estimated_yield,
    cast_money,
    month,
    month_range,
    rate_by_month,
)

_CDI = rate_by_month("cache_cdi", "cdi_aa")
_IPCA = rate_by_month("cache_ipca", "ipca_am")

RATE_SERIES_PARSE_SQL = f"SELECT * FROM {OBSERVATIONS}"

RATE_SERIES_RANGE_SQL = f"""
SELECT data, max(valor) FILTER (serie = 12) AS cdi_aa, max(valor) FILTER (serie = 433) AS ipca_am
FROM {CURRENT_SERIES}
WHERE serie IN (12, 433) AND data BETWEEN DATE '2023-01-01' AND DATE '2025-07-01' GROUP BY data
"""

RATE_LATEST_FIVE_SQL = f"""
SELECT serie, data, valor, (row_number() OVER (PARTITION BY serie ORDER BY data DESC))::INT AS recency
FROM {CURRENT_SERIES} QUALIFY recency <= 5
"""

MONTHLY_RATE_TABLE_SQL = f"""
WITH cdi AS {_CDI}, ipca AS {_IPCA}, known AS (SELECT mes FROM cdi UNION SELECT mes FROM ipca)
SELECT mes, cdi.rate AS cdi_aa, ipca.rate AS ipca_am, pow(1 + cdi.rate / 100, 1 / 12) - 1 AS cdi_am,
    (1 + cdi_am) / (1 + ipca.rate / 100) AS real_factor,
    product(1 + coalesce(cdi_am, 0)) OVER (ORDER BY mes) AS cdi_index,
    product(1 + coalesce(ipca.rate, 0) / 100) OVER (ORDER BY mes) AS ipca_index
FROM {month_range('(SELECT min(mes) FROM known)', '(SELECT max(mes) FROM known)')}
LEFT JOIN cdi USING (mes) LEFT JOIN ipca USING (mes)
"""

CONTRACT_YIELD_BACKFILL_SQL = f"""
WITH rates AS {_CDI}
SELECT id, {month('data_inicio')} AS competencia, pow(1 + rate / 100, 1 / 12) - 1 AS cdi_am,
    {estimated_yield('rates')} AS rentabilidade_estim
FROM fact_contrato LEFT JOIN rates ON mes = {month('data_inicio')}
"""

CONTRACT_RATE_ASOF_SQL = """
WITH rates AS (
    SELECT data, min(cdi_aa) AS cdi_aa FROM cache_cdi WHERE cdi_aa > -100 AND cdi_aa < 1000 GROUP BY data),
in_force AS (
    SELECT data_inicio, max(data) AS rate_date, arg_max(cdi_aa, data) AS cdi_aa
    FROM (SELECT DISTINCT data_inicio FROM fact_contrato) JOIN rates ON data <= data_inicio
    GROUP BY data_inicio)
SELECT id, rate_date, cdi_aa, (data_inicio - rate_date)::INT AS age_days
FROM fact_contrato LEFT JOIN in_force USING (data_inicio)
"""

REAL_CONTRIBUTIONS_SQL = f"""
WITH ipca AS {_IPCA},
totals AS (
    SELECT {month('data_inicio')} AS mes, {cast_money('sum(valor_mensal)')} AS total_mensal
    FROM fact_contrato WHERE data_inicio <= DATE '2024-12-31' GROUP BY mes)
SELECT totals.mes, total_mensal, coalesce(product(1 + rate / 100), 1) AS price_factor,
    total_mensal * price_factor AS total_real
FROM totals LEFT JOIN ipca ON ipca.mes > totals.mes AND ipca.mes <= DATE '2024-12-01'
GROUP BY totals.mes, total_mensal
"""

ACCRUED_CONTRIBUTION_BALANCE_SQL = f"""
WITH RECURSIVE cdi AS {_CDI},
unit(started, mes, months_paid, balance) AS (
    SELECT DISTINCT {month('data_inicio')}, {month('data_inicio')}, 0, 0::DOUBLE FROM fact_contrato
    UNION ALL
    SELECT started, (mes + INTERVAL 1 MONTH)::DATE, months_paid + 1,
        (balance + 1) * coalesce(pow(1 + rate / 100, 1 / 12), 1)
    FROM unit LEFT JOIN cdi USING (mes) WHERE mes < DATE '2025-01-01')
SELECT id, months_paid, {cast_money('months_paid * valor_mensal')} AS paid_total,
    valor_mensal * balance AS balance
FROM fact_contrato JOIN unit ON started = {month('data_inicio')} AND mes = DATE '2025-01-01'
WHERE upper(status) = 'ATIVO' AND valor_mensal IS NOT NULL AND data_inicio <= DATE '2024-12-31'
"""
