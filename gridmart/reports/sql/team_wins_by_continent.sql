SELECT constructor_name,
       max(wins) FILTER (continent = 'Europe') AS europe,
       max(wins) FILTER (continent = 'Asia') AS asia,
       max(wins) FILTER (continent = 'North America') AS north_america,
       max(wins) FILTER (continent = 'South America') AS south_america,
       max(wins) FILTER (continent = 'Oceania') AS oceania,
       max(wins) FILTER (continent = 'Africa') AS africa
FROM (SELECT constructor_name, continent, count(*) FILTER (finish_position = 1) AS wins
      FROM results
      JOIN large_teams USING (constructor_id)
      JOIN races USING (race_id)
      JOIN circuit_members USING (circuit_id)
      GROUP BY ALL)
GROUP BY constructor_name
ORDER BY europe DESC NULLS LAST, constructor_name
