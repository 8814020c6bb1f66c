SELECT id AS eid, instance_id,
       CAST(max(amount) FILTER (place = 1 AND array_index = 0) AS INTEGER) AS steps_0,
       CAST(max(amount) FILTER (place = 1 AND array_index = 1) AS INTEGER) AS steps_1,
       CAST(max(amount) FILTER (place = 1 AND array_index = 2) AS INTEGER) AS steps_2,
       CAST(max(amount) FILTER (place = 1 AND array_index = 3) AS INTEGER) AS steps_3,
       CAST(max(amount) FILTER (place = 1 AND array_index = 4) AS INTEGER) AS steps_4,
       CAST(max(amount) FILTER (place = 1 AND array_index = 5) AS INTEGER) AS steps_5,
       CAST(max(amount) FILTER (place = 1 AND array_index = 6) AS INTEGER) AS steps_6,
       max(amount) FILTER (place = 2 AND array_index = 0) AS sleep_hours_0,
       max(amount) FILTER (place = 2 AND array_index = 1) AS sleep_hours_1,
       max(amount) FILTER (place = 2 AND array_index = 2) AS sleep_hours_2,
       max(amount) FILTER (place = 2 AND array_index = 3) AS sleep_hours_3,
       max(amount) FILTER (place = 2 AND array_index = 4) AS sleep_hours_4,
       max(amount) FILTER (place = 2 AND array_index = 5) AS sleep_hours_5,
       max(amount) FILTER (place = 2 AND array_index = 6) AS sleep_hours_6,
       count(*) FILTER (place = 1 AND array_index NOT BETWEEN 0 AND 6) AS n_unplaced
FROM current_rows JOIN staged_cells USING (row_id, target_table)
WHERE target_table = 'wristband_days'
GROUP BY id, instance_id
