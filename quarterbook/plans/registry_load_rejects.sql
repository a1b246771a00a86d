-- Registry rows the registry load drops: missing codes and later copies of a code.
WITH coded AS (
    SELECT line_id, trim(registro_operadora, ' ') AS operator_id FROM operator_registry
),
firsts AS (
    SELECT operator_id, min(line_id) AS kept_line_id FROM coded WHERE operator_id <> '' GROUP BY operator_id
)
SELECT line_id, 'missing_code' AS reason, operator_id, CAST(NULL AS BIGINT) AS kept_line_id
FROM coded WHERE operator_id IS NULL OR operator_id = ''
UNION ALL
SELECT c.line_id, 'duplicate_code', c.operator_id, f.kept_line_id
FROM coded c JOIN firsts f USING (operator_id)
WHERE c.line_id <> f.kept_line_id
