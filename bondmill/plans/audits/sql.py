"""DuckDB reference queries that define the expected audit results."""

from bondmill.model import CONTRACTS, CUSTOMERS, ENTITIES, FACTS, PAYOUTS, Entity
from bondmill.plans.sql import (
    bi_table,
    clean,
    union_all_sql,
    iso_date,
    cast_money,
    trim,
)

PRIMARY_KEY_AUDIT_SQL = union_all_sql(lambda e: f"""
    SELECT '{e.name}' AS entity, id, count(*) AS row_count,
        count(DISTINCT row({', '.join(e.file_layout)})) AS versions,
        min(linha) AS first_linha, max(linha) AS last_linha
    FROM raw_{e.name} GROUP BY id HAVING id IS NULL OR count(*) > 1""")


def _orphans_sql(
    layer: str, entity: Entity, child_table: str, parent_query: str
) -> str:
    return f"""
    SELECT '{layer}' AS layer, '{entity.name}' AS entity, {entity.parent_key} AS parent_id,
        count(*) AS row_count, {cast_money(f'sum({entity.amount})')} AS amount_total
    FROM {child_table} AS child
    WHERE {entity.parent_key} IS NOT NULL
        AND NOT EXISTS (SELECT * FROM ({parent_query}) AS parent WHERE parent.id = child.{entity.parent_key})
    GROUP BY parent_id"""


FOREIGN_KEY_AUDIT_SQL = union_all_sql(
    lambda e: _orphans_sql("stored", e, e.table, f"FROM {e.parent.table}")
    + " UNION ALL "
    + _orphans_sql(
        "raw",
        e,
        f"raw_{e.name}",
        f"SELECT id FROM {e.parent.table} UNION ALL SELECT id FROM raw_{e.parent.name}",
    ),
    FACTS,
)

COLUMN_DOMAIN_AUDIT_SQL = f"""
SELECT 'clientes' AS entity, linha, 'estado' AS column_name, id, 'too_long' AS problem,
    estado AS raw_value
FROM raw_clientes WHERE length({trim('estado')}) > 2
UNION ALL
""" + union_all_sql(
    lambda e: f"""
    SELECT '{e.name}', linha, '{e.amount}', id, 'overflow', {e.amount}::VARCHAR
    FROM raw_{e.name} WHERE abs({e.amount}) >= 10000000000
    UNION ALL
    SELECT '{e.name}', linha, '{e.date}', id, 'bad_date', {e.date}
    FROM raw_{e.name} WHERE {trim(e.date)} <> '' AND {iso_date(e.date)} IS NULL"""
)


def _column_profile_sql(entity: Entity, name: str) -> str:
    blank_count = "NULL"
    padded_count = "NULL"
    max_length = "NULL"
    if entity.file_layout[name] == "string":
        blank_count = f"count(*) FILTER ({trim(name)} = '')"
        padded_count = f"count(*) FILTER ({trim(name)} <> {name})"
        max_length = f"max(length({name}))"
    return f"""
    SELECT '{entity.name}' AS entity, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        ({blank_count})::BIGINT AS blank_count, ({padded_count})::BIGINT AS padded_count,
        {max_length}::INT AS max_length
    FROM raw_{entity.name}"""


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(e, name) for e in ENTITIES for name in e.file_layout
)


def _ignored_changes_sql(entity: Entity, name: str) -> str:
    delivered_expr = iso_date(f"sent.{name}") if name == entity.date else f"sent.{name}"
    return f"""
    SELECT '{entity.name}' AS entity, id, '{name}' AS column_name,
        {clean(f'kept.{name}::VARCHAR')} AS stored_value, {clean(f'({delivered_expr})::VARCHAR')} AS sent_value, linha
    FROM {entity.table} AS kept JOIN (
        SELECT * FROM raw_{entity.name} QUALIFY linha = max(linha) OVER (PARTITION BY id)
    ) AS sent USING (id)
    WHERE stored_value IS DISTINCT FROM sent_value"""


IGNORED_CHANGES_AUDIT_SQL = " UNION ALL ".join(
    _ignored_changes_sql(e, name)
    for e in (CUSTOMERS, CONTRACTS)
    for name in e.stored_layout
    if name != "id"
)


def _columns_match_sql(entity: Entity) -> str:
    compare_cols = filter(None, (entity.date, entity.amount, entity.parent_key))
    return " AND ".join(
        f"w.{name} IS NOT DISTINCT FROM b.{name}" for name in compare_cols
    )


LAYER_RECONCILIATION_SQL = union_all_sql(lambda e: f"""
    SELECT '{e.name}' AS entity,
        CASE WHEN b.id IS NULL THEN 'only_warehouse' WHEN w.id IS NULL THEN 'only_bi'
            WHEN {_columns_match_sql(e)} THEN 'equal' ELSE 'different' END AS outcome,
        count(*) AS id_count, {cast_money(f'coalesce(sum(w.{e.amount}), 0)')} AS warehouse_total,
        {cast_money(f'coalesce(sum(b.{e.amount}), 0)')} AS bi_total
    FROM {e.table} AS w FULL JOIN {bi_table(e)} AS b ON w.id = b.id GROUP BY outcome""")

AGE_BAND_AUDIT_SQL = """
SELECT id, idade,
    CASE WHEN idade > 60 THEN '60+' WHEN idade > 45 THEN '46–60' WHEN idade > 35 THEN '36–45'
        WHEN idade > 25 THEN '26–35' WHEN idade IS NOT NULL THEN '18–25' END AS derived_band,
    CASE WHEN idade IS NULL THEN 'no_age' WHEN faixa_etaria IS NULL THEN 'no_band'
        WHEN faixa_etaria = derived_band THEN 'ok' ELSE 'differs' END AS verdict
FROM dim_cliente
"""

STATUS_REDEMPTION_MISMATCH_SQL = f"""
SELECT k.id AS contrato_id, status, if(count(r.id) = 0, 'no_redemption', 'not_marked') AS problem,
    count(r.id) AS redemptions, {cast_money('sum(r.valor)')} AS redeemed_total
FROM fact_contrato AS k LEFT JOIN fact_resgate AS r ON r.contrato_id = k.id
GROUP BY k.id, status HAVING coalesce(upper(status) = 'RESGATADO', false) = (count(r.id) = 0)
"""

PAYOUT_TIMELINE_AUDIT_SQL = """
SELECT 'premios' AS entity, id, 'after_redemption' AS problem, contrato_id, data_premio AS ref_date,
    limit_date, (data_premio - limit_date)::INT AS days_off
FROM fact_premio
JOIN (SELECT contrato_id, min(data_resgate) AS limit_date FROM fact_resgate GROUP BY ALL)
    USING (contrato_id)
WHERE data_premio > limit_date AND contrato_id IN (SELECT id FROM fact_contrato)
UNION ALL
""" + union_all_sql(
    lambda e: f"""
    SELECT '{e.name}', p.id, 'before_start', contrato_id, {e.date}, data_inicio,
        (data_inicio - {e.date})::INT
    FROM {e.table} AS p JOIN fact_contrato AS k ON k.id = contrato_id WHERE {e.date} < data_inicio""",
    PAYOUTS,
)

DUPLICATE_PAYOUTS_SQL = union_all_sql(
    lambda e: f"""
    SELECT '{e.name}' AS entity, id, contrato_id, valor, lag(id) OVER alike AS previous_id,
        ({e.date} - lag({e.date}) OVER alike)::INT AS gap_days
    FROM {e.table} WHERE contrato_id IS NOT NULL AND {e.date} IS NOT NULL AND valor IS NOT NULL
    WINDOW alike AS (PARTITION BY contrato_id, valor ORDER BY {e.date}, id) QUALIFY gap_days <= 3""",
    PAYOUTS,
)

PRIZE_FAIRNESS_AUDIT_SQL = """
WITH taking_part AS (
    SELECT id AS contrato_id,
        (SELECT min(data_resgate) FROM fact_resgate WHERE contrato_id = k.id) AS redeemed,
        (SELECT count(*) FROM fact_premio WHERE contrato_id = k.id AND year(data_premio) <= 2024) AS prizes,
        data_inicio, coalesce(upper(status) IN ('RESGATADO', 'CANCELADO'), false) AS closed
    FROM fact_contrato AS k WHERE year(data_inicio) <= 2024),
exposed AS (
    SELECT *, CASE WHEN redeemed >= data_inicio THEN redeemed END AS ended,
        least(ended, DATE '2024-12-31') - data_inicio + 1 AS days, ended IS NOT NULL OR NOT closed AS timed
    FROM taking_part),
fair AS (
    SELECT *, days * sum(prizes) FILTER (timed) OVER () / sum(days) FILTER (timed) OVER () AS expected_prizes,
        count(*) OVER () AS size
    FROM exposed)
SELECT contrato_id, prizes, expected_prizes,
    prizes * ln(nullif(prizes, 0) / expected_prizes) - prizes + expected_prizes AS surprise
FROM fair WHERE prizes > expected_prizes AND size * exp(-surprise) < 0.01
"""
