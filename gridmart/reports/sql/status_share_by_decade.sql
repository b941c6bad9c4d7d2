SELECT decade, status_group, entries,
       ((2000 * entries + total) // (2 * total) * 0.1)::DECIMAL(5, 1) AS pct_of_decade
FROM (SELECT season_decade AS decade, keyword_group AS status_group, count(*) AS entries,
             (sum(count(*)) OVER (PARTITION BY season_decade))::BIGINT AS total
      FROM results JOIN race_members USING (race_id) JOIN status_members USING (status_id)
      GROUP BY season_decade, keyword_group)
ORDER BY decade NULLS FIRST, entries DESC, status_group
