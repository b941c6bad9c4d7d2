WITH kept AS (
    SELECT * FROM history_facts
    WHERE linked_race_id IS NOT NULL AND (has_circuit OR table_name LIKE '%standing')
        AND (driver IS NOT NULL OR NOT needs_driver) AND (team IS NOT NULL OR NOT needs_team)
), reloaded AS (
    SELECT o.* FROM offered_facts o
    ANTI JOIN kept k ON k.table_name = o.table_name AND k.grain IS NOT DISTINCT FROM o.grain
    WHERE o.load_no = 2
)
SELECT table_name, coalesce(linked_race_id, -1) AS race_id,
       if(needs_driver, coalesce(driver[1], -1), NULL) AS driver_id,
       if(needs_team, coalesce(team[1], -1), NULL) AS constructor_id,
       count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after
FROM (SELECT *, true AS is_before FROM history_facts
      UNION ALL SELECT *, false FROM kept
      UNION ALL SELECT *, false FROM reloaded)
GROUP BY 1, 2, 3, 4
