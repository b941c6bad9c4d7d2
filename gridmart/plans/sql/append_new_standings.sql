SELECT snapshot, standing_id, load_no AS audit_key, linked_race_id,
       if(version_no IS NULL, -1, id) AS linked_member_id,
       coalesce(version_no, -1) AS linked_version_no, standing_position, points, wins
FROM (SELECT s.*, l.load_no, coalesce(r.race_id, -1) AS linked_race_id,
             (SELECT max(version_no) FROM loaded_versions v
              WHERE v.kind = s.snapshot AND v.member_id = s.id AND v.load_no <= l.load_no
                  AND v.effective_date <= r.race_date) AS version_no
      FROM (SELECT *, unnest(['driver', 'constructor']) AS snapshot,
                   unnest([driver_id, constructor_id]) AS id
            FROM standings) s
      JOIN two_loads l ON s.arrived_at < sees_before
      LEFT JOIN races r ON r.race_id = s.race_id AND r.arrived_at < sees_before
      WHERE s.id IS NOT NULL)
QUALIFY load_no = min(load_no) OVER (
    PARTITION BY snapshot, linked_race_id, linked_member_id, linked_version_no)
