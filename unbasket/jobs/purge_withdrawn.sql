SELECT target_table,
       count(*) AS n_before,
       count(withdrawn.id) AS n_deleted,
       count(*) - count(withdrawn.id) AS n_after,
       count(DISTINCT withdrawn.id) AS n_participants
FROM staged LEFT JOIN withdrawn USING (id)
GROUP BY target_table
