WITH seen AS (
    SELECT * FROM driver_states JOIN three_loads ON arrived_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY driver_id, load_no ORDER BY arrived_at DESC) = 1
), versions AS (
    SELECT driver_id, load_no, (row_number() OVER w)::INT AS version_no,
           row_number() OVER (ORDER BY load_no, driver_id) AS driver_key, code, nationality,
           if(row_number() OVER w = 1, DATE '1900-01-01', load_time::DATE) AS effective_date,
           coalesce(lead(load_time::DATE) OVER w - 1, DATE '9999-12-31') AS expiration_date,
           if(lead(load_no) OVER w IS NULL, 'Current', 'Expired') AS row_status
    FROM (SELECT * FROM seen
          QUALIFY [code, car_number, nationality] IS DISTINCT FROM
              lag([code, car_number, nationality]) OVER (PARTITION BY driver_id ORDER BY load_no))
    WINDOW w AS (PARTITION BY driver_id ORDER BY load_no)
), links AS (
    SELECT (SELECT max(driver_key) FROM versions v
            WHERE v.driver_id = e.driver_id AND v.load_no <= l.load_no
                AND v.effective_date <= r.race_date) AS driver_key
    FROM (SELECT race_id, driver_id, arrived_at FROM results
          UNION ALL SELECT race_id, driver_id, arrived_at FROM sprint_results) e
    JOIN three_loads l
        ON l.load_no = (SELECT min(load_no) FROM three_loads WHERE e.arrived_at < sees_before)
    JOIN races r ON r.race_id = e.race_id AND r.arrived_at < l.sees_before
)
SELECT driver_id, version_no, v.driver_key, full_name, v.code, v.nationality, effective_date,
       expiration_date, row_status,
       (SELECT count(*) FROM links WHERE links.driver_key = v.driver_key) AS race_entries
FROM versions v JOIN driver_members USING (driver_id)
