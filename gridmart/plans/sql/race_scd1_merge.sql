WITH seen AS (
    SELECT race_id, season, round_no, load_time,
           max(round_no) OVER (PARTITION BY load_no, season) AS last_round,
           sprint_date IS NOT NULL OR EXISTS (
               SELECT 1 FROM sprint_results s
               WHERE s.race_id = r.race_id AND s.arrived_at < sees_before) AS has_sprint
    FROM races r JOIN two_loads ON arrived_at < sees_before
), states AS (
    SELECT *, {'rounds_in_season': last_round,
               'is_season_finale': if(round_no = last_round, 'Yes', 'No'),
               'weekend_format': if(has_sprint, 'Sprint', 'Standard')} AS state
    FROM seen
)
SELECT race_id,
       row_number() OVER (ORDER BY min(load_time), season NULLS FIRST, round_no NULLS FIRST, race_id)
           AS race_key,
       season, round_no, unnest(arg_max(state, load_time)), min(load_time) AS inserted_at,
       if(count(DISTINCT state) > 1, max(load_time), min(load_time)) AS updated_at
FROM states
GROUP BY race_id, season, round_no
