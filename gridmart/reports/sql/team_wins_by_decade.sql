SELECT constructor_name,
       (sum(is_win) FILTER (decade = '1950s'))::BIGINT AS wins_1950s,
       (sum(is_win) FILTER (decade = '1960s'))::BIGINT AS wins_1960s,
       (sum(is_win) FILTER (decade = '1970s'))::BIGINT AS wins_1970s,
       (sum(is_win) FILTER (decade = '1980s'))::BIGINT AS wins_1980s,
       (sum(is_win) FILTER (decade = '1990s'))::BIGINT AS wins_1990s,
       (sum(is_win) FILTER (decade = '2000s'))::BIGINT AS wins_2000s,
       (sum(is_win) FILTER (decade = '2010s'))::BIGINT AS wins_2010s,
       (sum(is_win) FILTER (decade = '2020s'))::BIGINT AS wins_2020s
FROM star_results SEMI JOIN large_teams USING (constructor_id)
GROUP BY constructor_name
ORDER BY constructor_name
