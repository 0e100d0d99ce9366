"""Expected results of identity resolution, the only model with an exact answer, as DuckDB SQL."""

from bondmill.plans.sql import clean


def _normalize_text_sql(text: str) -> str:
    return rf"nfc_normalize(lower(regexp_replace({clean(text)}, '[\pZ\t-\r\x{{85}}]+', ' ', 'g')))"


CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE people AS (
    SELECT id, regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digits, {_normalize_text_sql('nome')} AS name,
        {_normalize_text_sql('estado')} AS state, idade
    FROM raw_clientes WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY linha) = 1),
links AS (
    SELECT a.id, b.id AS other FROM people AS a JOIN people AS b USING (digits)
    WHERE length(digits) IN (11, 14) AND digits <> repeat(digits[1], length(digits))
    UNION SELECT a.id, b.id FROM people AS a JOIN people AS b USING (name, state, idade)),
reach(id, reached) AS (
    SELECT id, id FROM people
    UNION SELECT reach.id, other FROM reach JOIN links ON links.id = reached)
SELECT id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
"""
