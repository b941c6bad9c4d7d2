SELECT session_type_key, result_id, load_no AS audit_key, coalesce(r.race_id, -1) AS race_id,
       if(year(race_date) >= 1900 AND d.since < sees_before, e.driver_id, -1) AS driver_id,
       if(year(race_date) >= 1900 AND t.since < sees_before, e.constructor_id, -1) AS constructor_id,
       coalesce(s.status_id, -1) AS status_id, points
FROM (SELECT 1 AS session_type_key, * FROM results
      UNION ALL BY NAME SELECT 2 AS session_type_key, * FROM sprint_results) e
JOIN two_loads ON e.arrived_at < sees_before
LEFT JOIN races r ON r.race_id = e.race_id AND r.arrived_at < sees_before
LEFT JOIN first_arrivals d ON d.kind = 'driver' AND d.member_id = e.driver_id
LEFT JOIN first_arrivals t ON t.kind = 'constructor' AND t.member_id = e.constructor_id
LEFT JOIN statuses s ON s.status_id = e.status_id
QUALIFY load_no = min(load_no) OVER (PARTITION BY session_type_key, result_id)
