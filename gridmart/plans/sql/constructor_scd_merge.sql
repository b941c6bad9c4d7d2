WITH seen AS (
    SELECT constructor_id, load_no, load_time::DATE AS load_date, constructor_name,
           coalesce(trim(nationality, ' '), 'Unknown') AS nationality
    FROM constructors JOIN three_loads ON arrived_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY constructor_id, load_no ORDER BY arrived_at DESC) = 1
), opened AS (
    SELECT * FROM seen
    QUALIFY [constructor_name, nationality] IS DISTINCT FROM
        lag([constructor_name, nationality]) OVER (PARTITION BY constructor_id ORDER BY load_no)
)
SELECT constructor_id, (row_number() OVER w)::INT AS version_no,
       row_number() OVER (ORDER BY load_no, constructor_id) AS constructor_key, constructor_ref,
       o.constructor_name, o.nationality,
       if(row_number() OVER w = 1, DATE '1900-01-01', load_date) AS effective_date,
       coalesce(lead(load_date) OVER w - 1, DATE '9999-12-31') AS expiration_date,
       if(lead(load_no) OVER w IS NULL, 'Current', 'Expired') AS row_status
FROM opened o JOIN team_members USING (constructor_id)
WINDOW w AS (PARTITION BY constructor_id ORDER BY load_no)
