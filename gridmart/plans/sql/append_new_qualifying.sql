SELECT qualify_id, load_no AS audit_key, race_id, best_lap_ms, best_lap_ms - pole_ms AS gap_ms,
       TRY_CAST((200000::BIGINT * gap_ms + pole_ms) // nullif(2::BIGINT * pole_ms, 0) * 0.001
                AS DECIMAL(7, 3)) AS gap_pct
FROM (SELECT *, if(race_id IS NULL, NULL, min(best_lap_ms) OVER (PARTITION BY load_no, race_id))
                    AS pole_ms
      FROM timed_qualifying JOIN two_loads ON arrived_at < sees_before)
QUALIFY load_no = min(load_no) OVER (PARTITION BY qualify_id)
