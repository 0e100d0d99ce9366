"""Reference DuckDB SQL for the expected result of each streaming job once all records are processed."""

from bondmill.model import CONTRACTS, PRIZES
from bondmill.plans.sql import (
    CURRENT_SERIES,
    OBSERVATIONS,
    clean,
    union_all_sql,
    deduplicated_records,
    is_storable,
    iso_date,
    cast_money,
    month,
)

STREAM_CONTRACT_LOAD_SQL = f"""
SELECT * EXCLUDE (linha), linha FROM {deduplicated_records(CONTRACTS)}
WHERE id NOT IN (SELECT id FROM fact_contrato)
"""

STREAM_MONTHLY_CONTRIBUTIONS_SQL = f"""
SELECT {month('data_inicio')} AS mes, count(*) AS contratos, {cast_money('sum(valor_mensal)')} AS total_mensal
FROM {deduplicated_records(CONTRACTS)} GROUP BY mes
"""

STREAM_STATUS_TOTALS_SQL = f"""
SELECT upper({clean('status')}) AS status, upper({clean('tipo_titulo')}) AS tipo_titulo,
    count(*) AS contratos, {cast_money('coalesce(sum(valor_mensal), 0)')} AS valor_total
FROM (
    SELECT * FROM raw_contratos WHERE {is_storable(CONTRACTS)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY enviado_em DESC, linha DESC) = 1)
GROUP BY 1, 2
"""

STREAM_PRIZES_BY_STATE_SQL = f"""
SELECT k.id IS NOT NULL AS known, upper(c.estado) AS estado, {month('data_premio')} AS mes,
    count(*) AS prizes, {cast_money('sum(valor)')} AS prize_total, max(valor) AS largest_prize
FROM {deduplicated_records(PRIZES)}
LEFT JOIN fact_contrato AS k ON k.id = contrato_id LEFT JOIN dim_cliente AS c ON c.id = cliente_id
GROUP BY 1, 2, 3
"""

STREAM_REDEMPTION_CONFIRMATION_SQL = f"""
SELECT r.linha, r.id AS resgate_id, contrato_id, count(k.linha) AS confirmations,
    min(k.linha) AS confirming_linha
FROM raw_resgates AS r
LEFT JOIN (SELECT * FROM raw_contratos WHERE upper({clean('status')}) = 'RESGATADO') AS k
    ON k.id = contrato_id
    AND k.enviado_em BETWEEN r.enviado_em - INTERVAL 168 HOURS AND r.enviado_em + INTERVAL 168 HOURS
GROUP BY r.linha, r.id, contrato_id
"""

STREAM_RATE_SERIES_SQL = f"""
SELECT serie, data, valor, resposta_id, answers FROM {CURRENT_SERIES}
JOIN (SELECT serie, data, count(DISTINCT resposta_id) AS answers FROM {OBSERVATIONS} GROUP BY ALL)
    USING (serie, data)
"""

STREAM_DELIVERY_MONITOR_SQL = union_all_sql(lambda e: f"""
    SELECT '{e.name}' AS entity, sent - back AS window_start, count(*) AS records,
        count(*) - count(id) AS null_ids, count(*) - count(dated) AS bad_dates,
        count(*) FILTER (dated < sent - 30) AS late_records
    FROM (
        SELECT id, {iso_date(e.date)} AS dated, enviado_em::DATE AS sent, unnest(range(7))::INT AS back
        FROM raw_{e.name})
    GROUP BY window_start""")
