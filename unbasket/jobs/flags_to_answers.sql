SELECT id AS eid, instance_id, array_index,
       string_agg(target_column, '|' ORDER BY place) FILTER (amount = 1) AS answers,
       CAST(count(*) FILTER (amount = 1) AS INTEGER) AS n_set,
       CAST(count(*) - count(*) FILTER (amount IN (0, 1)) AS INTEGER) AS n_unreadable,
       n_set > 1 AND count(*) FILTER (amount = 1 AND target_column = 'r_none') > 0 AS contradictory
FROM current_rows JOIN staged_cells USING (row_id, target_table)
WHERE target_table = 'postal_aches'
GROUP BY id, instance_id, array_index
