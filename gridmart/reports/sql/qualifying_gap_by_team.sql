SELECT constructor_name,
       (((2000 * sum(gap_pct))::BIGINT + count(gap_pct)) // nullif(2 * count(gap_pct), 0)
        * 0.001)::DECIMAL(7, 3) AS avg_gap_pct
FROM qualifying_gaps JOIN races USING (race_id) JOIN team_members USING (constructor_id)
WHERE season = 2024
GROUP BY constructor_name
ORDER BY avg_gap_pct NULLS LAST, constructor_name NULLS FIRST
