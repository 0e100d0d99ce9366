"""Expected results of the report queries, as DuckDB SQL."""

from bondmill.plans.sql import cast_money

_INDICATORS = f"""(
    SELECT ordinal, indicador, {cast_money('figure')} AS figure FROM (VALUES
        (1, 'Clientes Cadastrados', (SELECT count(*) FROM dim_cliente)),
        (2, 'Contratos Totais', (SELECT count(*) FROM fact_contrato)),
        (3, 'Contratos Ativos', (SELECT count(*) FROM fact_contrato WHERE status = 'ATIVO')),
        (4, 'Total Contribuído (R$)', (SELECT coalesce(sum(valor_mensal), 0) FROM fact_contrato))
    ) AS figures(ordinal, indicador, figure))"""

HEADLINE_INDICATORS_SQL = f"""
SELECT *, if(figure < 0, '-', '') || replace(format('{{:,}}', trunc(abs(figure))::BIGINT), ',', '.')
    || if(ordinal = 4, ',' || right(figure::VARCHAR, 2), '') AS formatted
FROM {_INDICATORS}
"""

REPORT_DATASETS_SQL = f"""
WITH cents AS (
    SELECT tipo_titulo, sign(sum(valor_mensal)) AS direction, nullif(count(valor_mensal), 0) AS n,
        abs(sum(valor_mensal) * 100)::HUGEINT AS size
    FROM fact_contrato WHERE tipo_titulo IS NOT NULL GROUP BY tipo_titulo)
SELECT 'monthly' AS dataset, strftime(data_inicio, '%Y-%m') AS label,
    {cast_money('sum(valor_mensal)')} AS figure
FROM fact_contrato GROUP BY label
UNION ALL
SELECT 'age_band', faixa_etaria, {cast_money('count(*)')}
FROM fact_contrato JOIN dim_cliente ON dim_cliente.id = cliente_id
WHERE faixa_etaria IS NOT NULL GROUP BY faixa_etaria
UNION ALL
SELECT 'bond_type', tipo_titulo,
    {cast_money('(direction * (size // n + (2 * (size % n) + size // n % 2 > n)::INT))::BIGINT * 0.01')}
FROM cents
UNION ALL
SELECT 'indicators', indicador, figure FROM {_INDICATORS}
"""
