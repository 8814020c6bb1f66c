SELECT row_id, id AS eid, target_table, staged_at, first_listed_at
FROM staged JOIN withdrawn USING (id)
WHERE staged_at >= first_listed_at
