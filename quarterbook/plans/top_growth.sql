-- Top 5 operators by growth from their first to their last fact row.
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
ranked AS (
    SELECT operator_id, amount,
           row_number() OVER (PARTITION BY operator_id ORDER BY year, quarter, row_id) AS from_start,
           row_number() OVER (PARTITION BY operator_id ORDER BY year DESC, quarter DESC, row_id DESC) AS from_end
    FROM facts
),
ends AS (
    SELECT f.operator_id, f.amount AS first_amount, l.amount AS last_amount
    FROM ranked f JOIN ranked l ON f.operator_id = l.operator_id AND f.from_start = 1 AND l.from_end = 1
),
labeled AS (
    SELECT e.operator_id, coalesce(r.legal_name, e.operator_id) AS label, e.first_amount, e.last_amount,
           CAST(e.last_amount * 100 AS HUGEINT) - CAST(e.first_amount * 100 AS HUGEINT) AS n,
           CAST(e.first_amount * 100 AS HUGEINT) AS d
    FROM ends e LEFT JOIN registry r USING (operator_id)
    WHERE e.first_amount > 0
      AND e.first_amount > -1000000000 AND e.first_amount < 1000000000
      AND e.last_amount > -1000000000 AND e.last_amount < 1000000000
)
SELECT operator_id, label, first_amount, last_amount,
       CAST(CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS growth_pct
FROM labeled
ORDER BY growth_pct DESC, operator_id
LIMIT 5
