-- The alerts that name an unknown column or operator, or whose nodes are not one tree.
-- uses: field_types
WITH RECURSIVE attached AS (
    SELECT alert_name, node_id, kind FROM alert_conditions WHERE parent_id IS NULL
    UNION
    SELECT child.alert_name, child.node_id, child.kind
    FROM attached JOIN alert_conditions child ON child.parent_id = attached.node_id
    WHERE child.alert_name = attached.alert_name AND attached.kind <> 'leaf'
)
SELECT alert_name
FROM alert_conditions LEFT JOIN field_types ON field = table_alias || '.' || column_name
WHERE kind = 'leaf' AND (field IS NULL OR coalesce(sql_op, '') NOT IN (
    '=', '<>', '!=', '<', '<=', '>', '>=', 'IN', 'NOT IN', 'IS NULL', 'IS NOT NULL', 'BETWEEN', 'LIKE', 'LAST_DAYS'))
UNION
SELECT alert_name FROM alert_conditions ANTI JOIN attached USING (node_id)
UNION
SELECT alert_name FROM alert_conditions WHERE parent_id IS NULL GROUP BY alert_name HAVING count(*) > 1
