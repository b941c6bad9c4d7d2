SELECT line_no, ids[1] AS result_id, ids[2] AS race_id, ids[3] AS driver_id,
       ids[4] AS constructor_id, ints[5] AS car_number, ints[6] AS grid,
       ints[7] AS finish_position, texts[8] AS position_text, ints[9] AS position_order,
       TRY_CAST(numerals[10] AS DECIMAL(6, 2)) AS points, ints[11] AS laps,
       texts[12] AS time_text, ints[13] AS time_ms, ints[14] AS fastest_lap,
       ints[15] AS fastest_lap_rank, texts[16] AS fastest_lap_time,
       TRY_CAST(numerals[17] AS DECIMAL(7, 3)) AS fastest_lap_speed, ids[18] AS status_id,
       CAST(len(list_filter(list_select(texts, [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 13, 14, 15, 17, 18]),
                            lambda t: t <> ''))
            - list_count([result_id, race_id, driver_id, constructor_id, car_number, grid,
                          finish_position, position_order, points, laps, time_ms, fastest_lap,
                          fastest_lap_rank, fastest_lap_speed, status_id]) AS INT) AS bad_values
FROM parsed_lines
WHERE file_name = 'results.csv' AND len(fields) = 18
