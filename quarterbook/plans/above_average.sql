-- Top 20 operators with at least two guarded rows above the mean guarded row.
WITH facts AS (
    SELECT line_id, operator_id, legal_name, quarter, year, amount, suspicious,
           row_number() OVER (ORDER BY line_id) AS row_id
    FROM (
        SELECT line_id,
               trim(cnpj, ' ') AS operator_id,
               trim(razao_social, ' ') AS legal_name,
               CASE WHEN regexp_full_match(trim(trimestre, ' '), '[+-]?[0-9]+')
                    THEN try_cast(trim(trimestre, ' ') AS SMALLINT) END AS quarter,
               CASE WHEN regexp_full_match(trim(ano, ' '), '[+-]?[0-9]+')
                    THEN try_cast(trim(ano, ' ') AS SMALLINT) END AS year,
               coalesce(
                   CASE WHEN regexp_full_match(replace(replace(valor_despesas, '.', ''), ',', '.'), '-?[0-9]+\.?[0-9]*')
                        THEN try_cast(replace(replace(valor_despesas, '.', ''), ',', '.') AS DECIMAL(20,2)) END,
                   0)::DECIMAL(20,2) AS amount,
               coalesce(lower(suspeito) IN ('true', '1', 'sim'), false) AS suspicious
        FROM expense_exports
    ) t
    WHERE operator_id <> '' AND quarter BETWEEN 1 AND 4 AND year IS NOT NULL
),
registry AS (
    SELECT line_id, operator_id, legal_name, state,
           row_number() OVER (ORDER BY line_id) AS row_id
    FROM (
        SELECT line_id,
               trim(registro_operadora, ' ') AS operator_id,
               trim(razao_social, ' ') AS legal_name,
               upper(trim(uf, ' ')) AS state,
               row_number() OVER (PARTITION BY trim(registro_operadora, ' ') ORDER BY line_id) AS copy
        FROM operator_registry
        WHERE trim(registro_operadora, ' ') <> ''
    ) r
    WHERE copy = 1
),
kept AS (SELECT operator_id, amount FROM facts WHERE amount > -1000000000 AND amount < 1000000000),
stats AS (SELECT sum(amount) AS s, count(*) AS n FROM kept),
counted AS (
    SELECT operator_id, count_if(amount * n > s) AS rows_above, count(*) AS rows_total
    FROM kept, stats GROUP BY operator_id
)
SELECT c.operator_id, coalesce(r.legal_name, c.operator_id) AS label, c.rows_above, c.rows_total
FROM counted c LEFT JOIN registry r USING (operator_id)
WHERE c.rows_above >= 2
ORDER BY rows_above DESC, label, operator_id
LIMIT 20
