WITH facts AS (
    SELECT 'results' AS measure_group, season, country, driver_id, race_date,
           finish_position AS place, coalesce(points, 0) AS scored, is_win
    FROM star_results
    UNION ALL BY NAME
    SELECT 'laps' AS measure_group, season, country, driver_id, race_date, lap_position AS place,
           coalesce(time_ms, 0) AS ms
    FROM star_laps
)
SELECT measure_group, request, member, served_from, count(*) AS fact_rows,
       min(place) AS best_position, sum(scored)::DECIMAL(18, 2) AS points, avg(is_win) AS win_rate,
       avg(ms) / 1000 AS avg_lap_seconds
FROM (SELECT facts.*, unnest(['total', 'season', 'country', 'nationality', 'month']) AS request,
             unnest([NULL, season::VARCHAR, country, nationality, strftime(race_date, '%Y-%m')])
                 AS member,
             unnest(['season', 'season', 'season_circuit', 'season_circuit_driver', 'fact'])
                 AS served_from
      FROM facts JOIN driver_members USING (driver_id))
GROUP BY ALL
