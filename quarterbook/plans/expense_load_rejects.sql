-- Expense export rows the fact load rejects, with the first rule each breaks.
SELECT line_id,
       CASE WHEN trim(cnpj, ' ') IS NULL OR trim(cnpj, ' ') = '' THEN 'missing_operator'
            WHEN NOT coalesce(regexp_full_match(trim(trimestre, ' '), '[+-]?[0-9]+')
                              AND try_cast(trim(trimestre, ' ') AS SMALLINT) BETWEEN 1 AND 4, false) THEN 'bad_quarter'
            ELSE 'bad_year' END AS reason,
       cnpj, trimestre, ano
FROM expense_exports
WHERE trim(cnpj, ' ') IS NULL OR trim(cnpj, ' ') = ''
   OR NOT coalesce(regexp_full_match(trim(trimestre, ' '), '[+-]?[0-9]+')
                   AND try_cast(trim(trimestre, ' ') AS SMALLINT) BETWEEN 1 AND 4, false)
   OR NOT coalesce(regexp_full_match(trim(ano, ' '), '[+-]?[0-9]+')
                   AND try_cast(trim(ano, ' ') AS SMALLINT) IS NOT NULL, false)
