WITH seen AS (
    SELECT status_id, load_time, [status_text] AS state
    FROM status_revisions JOIN two_loads ON arrived_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY status_id, load_no ORDER BY arrived_at DESC) = 1
), merged AS (
    SELECT status_id, row_number() OVER (ORDER BY min(load_time), status_id) AS status_key,
           arg_max(state, load_time)[1] AS wording, min(load_time) AS inserted_at,
           if(count(DISTINCT state) > 1, max(load_time), min(load_time)) AS updated_at
    FROM seen
    GROUP BY status_id
)
SELECT status_id, status_key, status_text, presumed_group AS status_group,
       if(presumed_group LIKE 'Finished%', 'Classified', 'Not classified') AS finish_classification,
       inserted_at, updated_at
FROM merged JOIN status_wordings ON status_text IS NOT DISTINCT FROM wording
