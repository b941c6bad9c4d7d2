WITH summed AS (
    SELECT race_id, driver_id, lap,
           if(count(ms) OVER w = lap, sum(ms) OVER w, NULL)::BIGINT AS elapsed_ms
    FROM (SELECT *, if(lap >= 1, time_ms, NULL) AS ms FROM distinct_laps)
    WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)
), running AS (
    SELECT race_id, driver_id, lap, (row_number() OVER w)::INT AS running_position,
           elapsed_ms - min(elapsed_ms) OVER w AS gap_to_leader_ms,
           elapsed_ms - lag(elapsed_ms) OVER w AS gap_ahead_ms
    FROM summed WHERE elapsed_ms IS NOT NULL
    WINDOW w AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)
)
SELECT s.*, now.* EXCLUDE (race_id, driver_id, lap),
       earlier.running_position - now.running_position AS places_gained
FROM summed s
LEFT JOIN running now ON now.race_id = s.race_id AND now.driver_id = s.driver_id AND now.lap = s.lap
LEFT JOIN running earlier
    ON earlier.race_id = s.race_id AND earlier.driver_id = s.driver_id AND earlier.lap + 1 = s.lap
