SELECT id AS eid, instance_id, array_index,
       CAST(max(moment) FILTER (place = 1) AS DATE) AS received_on,
       max(moment) FILTER (place = 2) AS opened_at,
       CAST(max(amount) FILTER (place = 3) AS INTEGER) AS sheets,
       max(amount) FILTER (place = 4) AS postage,
       max(text) FILTER (place = 5 AND NOT too_long) AS topic_code,
       max(text) FILTER (place = 6 AND NOT too_long) AS remark
FROM current_rows JOIN staged_cells USING (row_id, target_table)
WHERE target_table = 'postal_letters'
GROUP BY id, instance_id, array_index
