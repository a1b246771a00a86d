-- Typed registry rows: the lowest line_id of each trimmed code, numbered in line_id order.
SELECT line_id, row_number() OVER (ORDER BY line_id) AS row_id, operator_id, tax_id, legal_name,
       trade_name, category, state, registered_on
FROM (
    SELECT line_id,
           trim(registro_operadora, ' ') AS operator_id,
           trim(cnpj, ' ') AS tax_id,
           trim(razao_social, ' ') AS legal_name,
           nullif(trim(nome_fantasia, ' '), '') AS trade_name,
           nullif(trim(modalidade, ' '), '') AS category,
           upper(trim(uf, ' ')) AS state,
           CASE WHEN regexp_full_match(data_registro_ans, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(data_registro_ans, '%Y-%m-%d')::DATE
                WHEN regexp_full_match(data_registro_ans, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(data_registro_ans, '%d/%m/%Y')::DATE END AS registered_on,
           row_number() OVER (PARTITION BY trim(registro_operadora, ' ') ORDER BY line_id) AS copy
    FROM operator_registry
    WHERE trim(registro_operadora, ' ') <> ''
) r
WHERE copy = 1
