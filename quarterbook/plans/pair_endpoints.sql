-- Each operator's first and last fact row by period and row id.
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY operator_id ORDER BY year, quarter, row_id) AS from_start,
              row_number() OVER (PARTITION BY operator_id ORDER BY year DESC, quarter DESC, row_id DESC) AS from_end
    FROM facts
)
SELECT f.operator_id, f.row_id AS first_row_id, f.year AS first_year, f.quarter AS first_quarter, f.amount AS first_amount,
       l.row_id AS last_row_id, l.year AS last_year, l.quarter AS last_quarter, l.amount AS last_amount
FROM ranked f JOIN ranked l ON f.operator_id = l.operator_id AND f.from_start = 1 AND l.from_end = 1
