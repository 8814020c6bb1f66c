WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS holders, count(DISTINCT id) OVER () AS diagnosed
    FROM (SELECT DISTINCT id, upper(bare) AS code
          FROM current_rows JOIN staged_cells USING (row_id, target_table)
          WHERE target_table = 'hospital_diagnoses' AND place = 1 AND bare <> '')
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_both, a.holders AS n_a, b.holders AS n_b,
       count(*) * a.diagnosed / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.id = b.id AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders, a.diagnosed
HAVING count(*) >= 2
