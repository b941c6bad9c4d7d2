WITH frame AS (
    SELECT constructor_id, constructor_name,
           unnest((SELECT list(DISTINCT decade)
                   FROM star_results SEMI JOIN large_teams USING (constructor_id))) AS decade
    FROM large_teams
)
SELECT constructor_id, frame.constructor_name, decade, sum(is_win)::BIGINT AS wins
FROM frame LEFT JOIN star_results USING (constructor_id, decade)
GROUP BY ALL
