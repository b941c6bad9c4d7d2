WITH runs(run_no, load_no) AS (
    SELECT 1, 1
    UNION ALL SELECT 2, if(bool_or(fault <> 'clean'), 1, 2) FROM judged_facts WHERE load_no = 2
    UNION ALL SELECT 3, 2
), named AS (
    SELECT load_no, driver_id, forename || ' ' || surname AS full_name
    FROM drivers JOIN two_loads ON arrived_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY load_no, driver_id ORDER BY arrived_at DESC) = 1
)
SELECT run_no, driver_id, full_name, count(*) FILTER (session = 1) AS entries,
       count(*) FILTER (session = 1 AND finish_position = 1) AS wins,
       count(*) FILTER (session = 1 AND finish_position <= 3) AS podiums,
       (sum(points) FILTER (session = 1))::DECIMAL(18, 2) AS points,
       max(season) FILTER (session = 1) AS last_season,
       count(*) FILTER (session = 2) AS sprint_entries,
       count(*) FILTER (table_name = 'fact_qualifying') AS qualifying_entries,
       count(*) FILTER (table_name = 'fact_lap_time') AS lap_count,
       count(*) FILTER (table_name = 'fact_pit_stop') AS stop_count,
       count(*) FILTER (table_name = 'fact_driver_standing') AS standing_rows
FROM runs
JOIN named USING (load_no)
LEFT JOIN (FROM judged_facts WHERE fault = 'clean') USING (load_no, driver_id)
GROUP BY run_no, driver_id, full_name
