WITH violations AS (
    SELECT target_table, 'not_null' AS rule, row_id FROM staged WHERE NOT has_key
    UNION
    SELECT target_table, 'unique', row_id FROM staged WHERE has_key
    QUALIFY row_number() OVER (PARTITION BY target_table, id,
                               if(target_table = 'participant', NULL, [instance_id, array_index])) > 1
    UNION
    SELECT target_table, 'foreign_key', row_id FROM staged
    WHERE has_key AND id NOT IN (SELECT id FROM staged WHERE has_key AND target_table = 'participant')
    UNION
    SELECT target_table, 'width', row_id FROM staged WHERE NOT has_width
    UNION
    SELECT target_table, if(too_long, 'length', 'type'), row_id FROM staged_cells WHERE too_long OR wrong_type
)
SELECT target_table, rule, count(row_id) AS n_violations,
       CASE WHEN rule = 'foreign_key' THEN upper(left(target_table, 54)) || '_F_K1' END AS constraint_name
FROM (SELECT target_table, unnest(['not_null', 'unique', 'foreign_key', 'width', 'length', 'type']) AS rule
      FROM declared_tables)
LEFT JOIN violations USING (target_table, rule)
GROUP BY target_table, rule
