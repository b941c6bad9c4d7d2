WITH cells AS (
    SELECT season, constructor_id, nullif(count(result_id), 0) AS entries,
           sum(points)::DECIMAL(18, 2) AS points, nullif(count(qualify_id), 0) AS qualifying_entries,
           min(quali_position) AS best_quali_position, nullif(count(stop_no), 0) AS stop_count
    FROM (SELECT season, constructor_id, result_id, coalesce(points, 0) AS points FROM star_results
          UNION ALL BY NAME
          SELECT season, constructor_id, qualify_id, quali_position FROM star_qualifying
          UNION ALL BY NAME
          SELECT season, constructor_id, stop_no FROM star_stops)
    GROUP BY season, constructor_id
)
SELECT cells.*, season_laps, season_fastest_lap_ms
FROM cells
LEFT JOIN (SELECT season, count(*) AS season_laps, min(time_ms) AS season_fastest_lap_ms
           FROM star_laps GROUP BY season) l ON l.season IS NOT DISTINCT FROM cells.season
