WITH matched AS (
    SELECT season, coalesce(points, 0) AS points, v.nationality AS was, c.nationality AS now_is
    FROM results e
    JOIN races USING (race_id)
    JOIN driver_versions v
        ON v.driver_id = e.driver_id AND race_date BETWEEN v.effective_date AND v.expiration_date
    JOIN driver_versions c ON c.driver_id = e.driver_id AND c.row_status = 'Current'
)
SELECT season, nationality,
       sum(past)::BIGINT AS entries_as_was, sum(past * points)::DECIMAL(18, 2) AS points_as_was,
       sum(1 - past)::BIGINT AS entries_as_is,
       sum((1 - past) * points)::DECIMAL(18, 2) AS points_as_is
FROM (SELECT season, was AS nationality, points, 1 AS past FROM matched
      UNION ALL SELECT season, now_is, points, 0 FROM matched)
GROUP BY ALL
