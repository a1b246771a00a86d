-- Guarded total and row count per state and operator.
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
op_totals AS (
    SELECT coalesce(r.state, 'SEM_UF') AS state, f.operator_id,
           CAST(sum(f.amount) AS DECIMAL(20,2)) AS total, count(*) AS rows
    FROM facts f LEFT JOIN registry r USING (operator_id)
    WHERE f.amount > -1000000000 AND f.amount < 1000000000
    GROUP BY 1, 2
),
states AS (
    SELECT state, CAST(sum(total) AS DECIMAL(20,2)) AS total, count(DISTINCT operator_id) AS operator_count,
           CAST(sum(total) * 100 AS HUGEINT) AS cents
    FROM op_totals GROUP BY state
)
SELECT state, operator_id, total, rows FROM op_totals
