SELECT standing_id, round_no, race_name, full_name, points AS cumulative_points, standing_position
FROM standings JOIN races USING (race_id) JOIN driver_members USING (driver_id)
WHERE season = 2021 AND driver_ref IN ('quelmarsh', 'dunsolvar')
ORDER BY round_no NULLS FIRST, full_name NULLS FIRST, standing_id
