WITH seen AS (
    SELECT circuit_id, load_time,
           {'circuit_ref': circuit_ref, 'circuit_name': circuit_name,
            'city': coalesce(city, 'Unknown'),
            'country': if(country = 'United States', 'USA', coalesce(country, 'Unknown')),
            'lat': lat, 'lng': lng, 'alt': alt} AS state
    FROM circuits JOIN two_loads ON arrived_at < sees_before
    QUALIFY row_number() OVER (PARTITION BY circuit_id, load_no ORDER BY arrived_at DESC) = 1
)
SELECT circuit_id, row_number() OVER (ORDER BY min(load_time), circuit_id) AS circuit_key,
       unnest(arg_max(state, load_time)), min(load_time) AS inserted_at,
       if(count(DISTINCT state) > 1, max(load_time), min(load_time)) AS updated_at
FROM seen
GROUP BY circuit_id
