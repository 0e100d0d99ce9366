"""DuckDB reference queries that produce the expected results of the portfolio analyses."""

from bondmill.plans.sql import cast_money, month, month_range, rate_by_month

_PAYMENTS = """(
    SELECT true AS is_prize, contrato_id, data_premio AS ref_date, valor FROM fact_premio
    UNION ALL SELECT false, contrato_id, data_resgate, valor FROM fact_resgate)"""

_WITH_FIRST_REDEMPTION = """(
    SELECT *, (SELECT min(data_resgate) FROM fact_resgate WHERE contrato_id = k.id) AS ended
    FROM fact_contrato AS k)"""

_ACTIVE_TOTALS = f"""(
    SELECT cliente_id, {cast_money('sum(valor_mensal)')} AS active_total FROM fact_contrato
    WHERE upper(status) = 'ATIVO' AND valor_mensal > 0 AND cliente_id IS NOT NULL GROUP BY cliente_id)"""

CONTRACT_LEDGER_SQL = f"""
SELECT id AS contrato_id, cliente_id, valor_mensal, coalesce(p.n, 0) AS prizes,
    coalesce(r.n, 0) AS redemptions, {cast_money('coalesce(p.total, 0)')} AS prize_total,
    {cast_money('coalesce(r.total, 0)')} AS redeemed_total, last_prize, first_redemption
FROM fact_contrato
LEFT JOIN (
    SELECT contrato_id AS id, count(*) AS n, sum(valor) AS total, max(data_premio) AS last_prize
    FROM fact_premio GROUP BY contrato_id) AS p USING (id)
LEFT JOIN (
    SELECT contrato_id AS id, count(*) AS n, sum(valor) AS total, min(data_resgate) AS first_redemption
    FROM fact_resgate GROUP BY contrato_id) AS r USING (id)
"""

# Solve by bisection on the explicit sum of powers. The n-th root of the multiple is the factor's upper bound.
CONTRACT_INTERNAL_RETURN_SQL = f"""
WITH RECURSIVE redeemed AS (
    SELECT contrato_id, {cast_money('sum(valor)')} AS received, received::DOUBLE / valor_mensal AS multiple,
        date_diff('month', data_inicio, max(ref_date) FILTER (NOT is_prize))::INT + 1 AS n
    FROM fact_contrato JOIN {_PAYMENTS} ON contrato_id = id
    WHERE valor > 0 AND ref_date IS NOT NULL AND valor_mensal > 0
    GROUP BY contrato_id, data_inicio, valor_mensal
    HAVING max(ref_date) FILTER (NOT is_prize) >= data_inicio),
search(contrato_id, n, multiple, step, low, width) AS (
    SELECT contrato_id, n, multiple, 0, 0::DOUBLE, pow(multiple, 1 / n) / 2 FROM redeemed
    UNION ALL
    SELECT contrato_id, n, multiple, step + 1,
        if(list_sum(list_transform(range(1, n + 1), lambda k: pow(low + width, k))) <= multiple,
            low + width, low),
        width / 2
    FROM search WHERE step < 90)
SELECT contrato_id, redeemed.n AS months_paid, received, low AS monthly_factor
FROM redeemed JOIN search USING (contrato_id) WHERE step = 90
"""

REALIZED_RETURN_VS_CDI_SQL = f"""
SELECT upper(tipo_titulo) AS tipo_titulo, year(data_inicio)::INT AS ano, count(*) AS contratos,
    count(*) FILTER (monthly_factor > pow(1 + rate / 100, 1 / 12) + 1e-9) AS beat_cdi,
    avg(pow(1 + rate / 100, 1 / 12) - 1) AS mean_cdi_am, median(monthly_factor - 1) AS median_return
FROM ({CONTRACT_INTERNAL_RETURN_SQL})
JOIN fact_contrato ON id = contrato_id
JOIN {rate_by_month('cache_cdi', 'cdi_aa')} ON mes = {month('data_inicio')}
GROUP BY 1, 2
"""

REDEMPTION_OUTLIERS_SQL = """
WITH ratios AS (
    SELECT r.id AS resgate_id, contrato_id, upper(tipo_titulo) AS tipo_titulo,
        valor::DOUBLE / (valor_mensal * (date_diff('month', data_inicio, data_resgate) + 1))::DOUBLE
            AS payout_ratio
    FROM fact_resgate AS r JOIN fact_contrato AS k ON k.id = contrato_id
    WHERE valor > 0 AND valor_mensal > 0 AND data_resgate >= data_inicio),
centred AS (SELECT *, median(payout_ratio) OVER (PARTITION BY tipo_titulo) AS median_ratio FROM ratios)
SELECT *, median(abs(payout_ratio - median_ratio)) OVER (PARTITION BY tipo_titulo) AS spread
FROM centred QUALIFY payout_ratio > median_ratio + 10 * spread
"""

STATE_STATUS_MATRIX_SQL = """
SELECT upper(c.estado) AS estado, year(k.data_inicio)::INT AS ano,
    quarter(k.data_inicio)::INT AS trimestre,
    count(*) FILTER (upper(status) = 'ATIVO') AS ativo,
    count(*) FILTER (upper(status) = 'RESGATADO') AS resgatado,
    count(*) FILTER (upper(status) = 'CANCELADO') AS cancelado,
    count(*) - ativo - resgatado - cancelado AS other_status, count(DISTINCT cliente_id) AS customers
FROM fact_contrato AS k LEFT JOIN dim_cliente AS c ON c.id = cliente_id GROUP BY 1, 2, 3
"""

TOP_WINNERS_BY_STATE_SQL = f"""
SELECT estado, ano,
    (row_number() OVER (PARTITION BY estado, ano ORDER BY prize_total DESC, cliente_id))::INT AS place,
    cliente_id, nome, prizes, prize_total
FROM (
    SELECT upper(estado) AS estado, year(data_premio)::INT AS ano, cliente_id, nome,
        count(*) AS prizes, {cast_money('sum(valor)')} AS prize_total
    FROM fact_premio JOIN fact_contrato AS k ON k.id = contrato_id JOIN dim_cliente AS c ON c.id = cliente_id
    WHERE data_premio IS NOT NULL AND valor IS NOT NULL GROUP BY 1, 2, 3, 4)
QUALIFY place <= 10
"""

CUSTOMER_CONCENTRATION_SQL = f"""
SELECT *, row_number() OVER ranking AS place, {cast_money('sum(active_total) OVER ranking')} AS running_total,
    running_total::DOUBLE / (sum(active_total) OVER ())::DOUBLE AS running_share
FROM {_ACTIVE_TOTALS} WINDOW ranking AS (ORDER BY active_total DESC, cliente_id)
"""

INCOME_COMMITMENT_SQL = f"""
SELECT upper(estado) AS estado, faixa_etaria, count(*) AS customers,
    count(*) FILTER (active_total > renda_mensal) AS over_income,
    quantile_cont(active_total::DOUBLE / renda_mensal::DOUBLE, 0.5) AS median_commitment,
    quantile_cont(active_total::DOUBLE / renda_mensal::DOUBLE, 0.9) AS p90_commitment
FROM dim_cliente JOIN {_ACTIVE_TOTALS} ON cliente_id = id WHERE renda_mensal > 0 GROUP BY 1, 2
"""

REPURCHASE_AFTER_REDEMPTION_SQL = f"""
SELECT r.id AS resgate_id, own.cliente_id, count(later.id) AS new_contracts,
    {cast_money('coalesce(sum(later.valor_mensal), 0)')} AS new_total,
    min(later.data_inicio - data_resgate)::INT AS days_to_next
FROM fact_resgate AS r JOIN fact_contrato AS own ON own.id = r.contrato_id
LEFT JOIN fact_contrato AS later ON later.cliente_id = own.cliente_id AND later.id <> own.id
    AND later.data_inicio BETWEEN data_resgate + 1 AND data_resgate + 90
WHERE data_resgate IS NOT NULL AND own.cliente_id IS NOT NULL GROUP BY r.id, own.cliente_id
"""

MONTHLY_CASH_FLOW_SQL = f"""
WITH payments AS {_PAYMENTS},
dates AS (SELECT ref_date FROM payments UNION ALL SELECT data_inicio FROM fact_contrato),
counted AS (SELECT * FROM {_WITH_FIRST_REDEMPTION} WHERE upper(status) IS DISTINCT FROM 'CANCELADO'),
flows AS (
    SELECT mes, count(id) AS in_force, {cast_money('coalesce(sum(valor_mensal), 0)')} AS contributions,
        (SELECT {cast_money('coalesce(sum(valor), 0)')} FROM payments
            WHERE is_prize AND {month('ref_date')} = mes) AS prize_total,
        (SELECT {cast_money('coalesce(sum(valor), 0)')} FROM payments
            WHERE NOT is_prize AND {month('ref_date')} = mes) AS redeemed_total
    FROM {month_range('(SELECT min(ref_date) FROM dates)', "DATE '2024-12-01'")}
    LEFT JOIN counted
        ON {month('data_inicio')} <= mes AND mes < coalesce({month('ended')}, DATE '9999-12-31')
    GROUP BY mes)
SELECT *, {cast_money('contributions - prize_total - redeemed_total')} AS net_flow,
    {cast_money('sum(net_flow) OVER (ORDER BY mes)')} AS running_net
FROM flows
"""

MONTHLY_CUSTOMER_MOVEMENT_SQL = f"""
WITH calendar AS {month_range('(SELECT min(data_inicio) FROM fact_contrato)', "DATE '2024-12-01'")},
present AS (
    SELECT DISTINCT mes, cliente_id, min(mes) OVER (PARTITION BY cliente_id) AS since
    FROM calendar JOIN {_WITH_FIRST_REDEMPTION}
        ON {month('data_inicio')} <= mes AND mes < coalesce({month('ended')}, DATE '9999-12-31')
    WHERE upper(status) IS DISTINCT FROM 'CANCELADO' AND cliente_id IS NOT NULL),
earlier AS (SELECT (mes + INTERVAL 1 MONTH)::DATE AS mes, cliente_id, true AS was_present FROM present)
SELECT mes, count(*) FILTER (since = mes) AS won,
    count(*) FILTER (since < mes AND was_present IS NULL) AS won_back,
    count(*) FILTER (since IS NULL AND was_present) AS lost, count(since) AS active
FROM calendar LEFT JOIN (FROM present FULL JOIN earlier USING (mes, cliente_id)) USING (mes) GROUP BY mes
"""

CONTRIBUTION_GROWTH_SQL = f"""
WITH dated AS (
    SELECT upper(tipo_titulo) AS kind, {month('data_inicio')} AS started, valor_mensal
    FROM fact_contrato WHERE data_inicio IS NOT NULL),
totals AS (
    SELECT tipo_titulo, mes, {cast_money('coalesce(sum(valor_mensal), 0)')} AS total_mensal
    FROM (SELECT DISTINCT kind AS tipo_titulo FROM dated)
    JOIN {month_range('(SELECT min(started) FROM dated)', '(SELECT max(started) FROM dated)')} ON true
    LEFT JOIN dated ON started = mes AND kind IS NOT DISTINCT FROM tipo_titulo
    GROUP BY tipo_titulo, mes)
SELECT *,
    {cast_money('sum(total_mensal) OVER (PARTITION BY tipo_titulo, year(mes) ORDER BY mes)')} AS year_to_date,
    total_mensal::DOUBLE / nullif(lag(total_mensal, 1) OVER series, 0) AS month_ratio,
    total_mensal::DOUBLE / nullif(lag(total_mensal, 12) OVER series, 0) AS year_ratio
FROM totals WINDOW series AS (PARTITION BY tipo_titulo ORDER BY mes)
"""

ROLLING_DAILY_PAYOUTS_SQL = f"""
WITH located AS (
    SELECT upper(estado) AS estado, contrato_id, ref_date AS paid_on, coalesce(valor, 0) AS valor,
        unnest(range(30))::INT AS age
    FROM {_PAYMENTS}
    LEFT JOIN fact_contrato AS k ON k.id = contrato_id LEFT JOIN dim_cliente AS c ON c.id = cliente_id
    WHERE ref_date IS NOT NULL)
SELECT estado, paid_on + age AS ref_date, count(*) FILTER (age = 0) AS payments,
    {cast_money('sum(valor) FILTER (age = 0)')} AS day_total, {cast_money('sum(valor)')} AS total_30d,
    count(DISTINCT contrato_id) AS contracts_30d
FROM located GROUP BY 1, 2 HAVING payments > 0
"""

COHORT_REDEMPTION_CURVE_SQL = f"""
WITH aged AS (
    SELECT {month('data_inicio')} AS cohort,
        CASE WHEN ended IS NOT NULL THEN greatest(date_diff('month', data_inicio, ended), 0) END AS age,
        unnest(range(date_diff('month', data_inicio, DATE '2024-12-31') + 1))::INT AS age_months
    FROM {_WITH_FIRST_REDEMPTION})
SELECT cohort, age_months, count(*) AS contratos, count(*) FILTER (age = age_months) AS redeemed,
    count(*) FILTER (age <= age_months) AS redeemed_so_far, redeemed_so_far / contratos AS taxa_resgate
FROM aged GROUP BY cohort, age_months
"""

REDEMPTION_SURVIVAL_SQL = """
WITH lives AS (
    SELECT upper(tipo_titulo) AS kind, ended,
        (coalesce(ended, DATE '2024-12-31') - data_inicio)::INT AS duration
    FROM (
        SELECT *, (SELECT min(data_resgate) FROM fact_resgate WHERE contrato_id = k.id
            AND data_resgate BETWEEN k.data_inicio AND DATE '2024-12-31') AS ended
        FROM fact_contrato AS k)
    WHERE data_inicio <= DATE '2024-12-31' AND upper(status) IS DISTINCT FROM 'CANCELADO'),
events AS (
    SELECT kind AS tipo_titulo, duration AS duration_days, count(*) AS redeemed
    FROM lives WHERE ended IS NOT NULL GROUP BY ALL),
risks AS (
    SELECT tipo_titulo, duration_days,
        (SELECT count(*) FROM lives
            WHERE kind IS NOT DISTINCT FROM tipo_titulo AND duration >= duration_days) AS at_risk,
        redeemed
    FROM events)
SELECT *,
    product(1 - redeemed / at_risk) OVER (PARTITION BY tipo_titulo ORDER BY duration_days) AS survival
FROM risks
"""
