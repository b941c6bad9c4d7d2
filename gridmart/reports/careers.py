"""Spark SQL report that depends only on the constellation schema's table names."""

# Career totals per driver from five fact tables, each aggregated before the join to avoid fan-out.
DRIVER_CAREERS = """
WITH results AS (
    SELECT driver_key, session_type, count(*) AS entries, sum(is_win) AS wins,
           sum(is_podium) AS podiums, sum(points) AS points, max(season) AS last_season
    FROM fact_result JOIN dim_session_type USING (session_type_key)
    GROUP BY driver_key, session_type
)
SELECT d.driver_id, d.full_name,
       zeroifnull(r.entries) AS entries, zeroifnull(r.wins) AS wins,
       zeroifnull(r.podiums) AS podiums, CAST(r.points AS DECIMAL(18, 2)) AS points, r.last_season,
       zeroifnull(s.entries) AS sprint_entries, zeroifnull(q.n) AS qualifying_entries,
       zeroifnull(l.n) AS lap_count, zeroifnull(p.n) AS stop_count, zeroifnull(t.n) AS standing_rows
FROM dim_driver d
LEFT JOIN (SELECT * FROM results WHERE session_type = 'Grand Prix') r USING (driver_key)
LEFT JOIN (SELECT * FROM results WHERE session_type = 'Sprint') s USING (driver_key)
LEFT JOIN (SELECT driver_key, count(*) n FROM fact_qualifying GROUP BY ALL) q USING (driver_key)
LEFT JOIN (SELECT driver_key, count(*) n FROM fact_lap_time GROUP BY ALL) l USING (driver_key)
LEFT JOIN (SELECT driver_key, count(*) n FROM fact_pit_stop GROUP BY ALL) p USING (driver_key)
LEFT JOIN (SELECT driver_key, count(*) n FROM fact_driver_standing GROUP BY ALL) t
    USING (driver_key)
"""
