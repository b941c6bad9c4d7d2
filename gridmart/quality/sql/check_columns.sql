WITH counted AS (
    SELECT 'races' AS table_name, count(*) AS checked_rows, MAP {
        'season not_null': count(*) - count(season),
        'round_no not_null': count(*) - count(round_no),
        'race_name not_null': count(*) - count(race_name),
        'race_date not_null': count(*) - count(race_date),
        'race_name width': count(*) FILTER (length(race_name) > 100),
        'round_no range': count(*) FILTER (round_no NOT BETWEEN 0 AND 255)
    } AS found FROM races
    UNION ALL SELECT 'drivers', count(*), MAP {
        'forename not_null': count(*) - count(forename),
        'surname not_null': count(*) - count(surname),
        'code width': count(*) FILTER (length(code) > 3),
        'forename width': count(*) FILTER (length(forename) > 50),
        'surname width': count(*) FILTER (length(surname) > 50),
        'url width': count(*) FILTER (length(url) > 255)
    } FROM drivers
    UNION ALL SELECT 'constructors', count(*), MAP {
        'constructor_name not_null': count(*) - count(constructor_name),
        'constructor_name width': count(*) FILTER (length(constructor_name) > 100)
    } FROM constructors
    UNION ALL SELECT 'statuses', count(*), MAP {
        'status_text not_null': count(*) - count(status_text),
        'status_text width': count(*) FILTER (length(status_text) > 50)
    } FROM statuses
    UNION ALL SELECT 'results', count(*), MAP {
        'race_id not_null': count(*) - count(race_id),
        'driver_id not_null': count(*) - count(driver_id),
        'constructor_id not_null': count(*) - count(constructor_id),
        'status_id not_null': count(*) - count(status_id),
        'points not_null': count(*) - count(points),
        'laps not_null': count(*) - count(laps),
        'points range': count(*) FILTER (abs(points) > 999.99)
    } FROM results
    UNION ALL SELECT 'qualifying', count(*), MAP {
        'quali_position not_null': count(*) - count(quali_position)
    } FROM qualifying
    UNION ALL SELECT 'lap_times', count(*), MAP {
        'time_ms not_null': count(*) - count(time_ms)
    } FROM lap_times
    UNION ALL SELECT 'pit_stops', count(*), MAP {
        'lap not_null': count(*) - count(lap)
    } FROM pit_stops
    UNION ALL SELECT 'standings', count(*), MAP {
        'standing_position not_null': count(*) - count(standing_position),
        'points not_null': count(*) - count(points),
        'wins not_null': count(*) - count(wins)
    } FROM standings
)
SELECT table_name, split_part(finding.key, ' ', 1) AS column_name,
       split_part(finding.key, ' ', 2) AS rule, checked_rows, finding.value AS violations
FROM (SELECT *, unnest(map_entries(found)) AS finding FROM counted)
