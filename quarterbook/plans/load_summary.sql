-- Typed summary rows whose three money fields are null or numbers, numbered in line_id order.
WITH parsed AS (
    SELECT line_id,
           trim(razao_social, ' ') AS legal_name,
           upper(trim(uf, ' ')) AS state,
           total_despesas AS t_raw, media_despesas_trimestre AS m_raw, desvio_padrao_despesas AS d_raw,
           replace(replace(total_despesas, '.', ''), ',', '.') AS t,
           replace(replace(media_despesas_trimestre, '.', ''), ',', '.') AS m,
           replace(replace(desvio_padrao_despesas, '.', ''), ',', '.') AS d
    FROM summary_exports
),
ok AS (
    SELECT * FROM parsed
    WHERE (t_raw IS NULL OR (regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') AND try_cast(t AS DECIMAL(20,2)) IS NOT NULL))
      AND (m_raw IS NULL OR (regexp_full_match(m, '-?[0-9]+(\.[0-9]+)?') AND try_cast(m AS DECIMAL(20,2)) IS NOT NULL))
      AND (d_raw IS NULL OR (regexp_full_match(d, '-?[0-9]+(\.[0-9]+)?') AND try_cast(d AS DECIMAL(20,2)) IS NOT NULL))
)
SELECT line_id, row_number() OVER (ORDER BY line_id) AS row_id, legal_name, state,
       try_cast(t AS DECIMAL(20,2)) AS total,
       try_cast(m AS DECIMAL(20,2)) AS quarter_mean,
       try_cast(d AS DECIMAL(20,2)) AS quarter_stddev
FROM ok
