-- Count, exact sum and mean of guarded fact amounts.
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
)
SELECT count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / nullif(count(*), 0) AS mean
FROM facts WHERE amount > -1000000000 AND amount < 1000000000
