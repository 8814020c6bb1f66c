SELECT row_id, id AS eid, target_table, staged_at
FROM staged child
WHERE id IS NOT NULL AND target_table <> 'participant'
  AND NOT EXISTS (SELECT 1 FROM staged root
                  WHERE root.target_table = 'participant' AND root.id = child.id
                    AND root.staged_at <= child.staged_at + INTERVAL 1 HOUR)
