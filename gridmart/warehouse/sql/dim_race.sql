SELECT race_id, race_key, season, season_decade AS decade, round_no, rounds_in_season,
       is_season_finale, race_name, race_date, start_time,
       if(sprint_date IS NOT NULL OR race_id IN (SELECT race_id FROM sprint_results), 1, 0)
           AS has_sprint
FROM race_members
