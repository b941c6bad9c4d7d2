WITH states AS (
    SELECT r.race_id, load_no, {
        'entrants': nullif(count(result_id), 0),
        'stop_count': (SELECT nullif(count(*), 0) FROM distinct_stops s
                       WHERE s.race_id = r.race_id AND s.arrived_at < sees_before),
        'race_laps': max(laps),
        'winner_driver_id':
            coalesce(first(driver_id ORDER BY result_id) FILTER (finish_position = 1), -1),
        'pole_driver_id': coalesce(first(driver_id ORDER BY result_id) FILTER (grid = 1), -1),
        'winner_time_ms': first(time_ms ORDER BY result_id) FILTER (finish_position = 1)
    } AS state
    FROM races r
    JOIN two_loads ON r.arrived_at < sees_before
    LEFT JOIN results e ON e.race_id = r.race_id AND e.arrived_at < sees_before
    GROUP BY r.race_id, load_no, sees_before
)
SELECT race_id, unnest(arg_max(state, load_no)),
       if(count(DISTINCT state) > 1, max(load_no), min(load_no)) AS audit_key
FROM states
GROUP BY race_id
