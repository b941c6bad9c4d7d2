-- Views over the feed's tables that the plain SQL statements share. Each may use those above it.

CREATE VIEW home_countries AS
SELECT * FROM (VALUES
    ('American', 'USA'), ('American-Italian', 'USA'), ('Argentine', 'Argentina'),
    ('Argentine-Italian', 'Argentina'), ('Argentinian', 'Argentina'), ('Australian', 'Australia'),
    ('Austrian', 'Austria'), ('Belgian', 'Belgium'), ('Brazilian', 'Brazil'), ('British', 'UK'),
    ('Canadian', 'Canada'), ('Chilean', 'Chile'), ('Chinese', 'China'), ('Colombian', 'Colombia'),
    ('Czech', 'Czech Republic'), ('Danish', 'Denmark'), ('Dutch', 'Netherlands'),
    ('East German', 'Germany'), ('Finnish', 'Finland'), ('French', 'France'), ('German', 'Germany'),
    ('Hong Kong', 'Hong Kong'), ('Hungarian', 'Hungary'), ('Indian', 'India'),
    ('Indonesian', 'Indonesia'), ('Irish', 'Ireland'), ('Italian', 'Italy'), ('Japanese', 'Japan'),
    ('Liechtensteiner', 'Liechtenstein'), ('Malaysian', 'Malaysia'), ('Mexican', 'Mexico'),
    ('Monegasque', 'Monaco'), ('New Zealander', 'New Zealand'), ('Polish', 'Poland'),
    ('Portuguese', 'Portugal'), ('Rhodesian', 'Rhodesia'), ('Russian', 'Russia'),
    ('South African', 'South Africa'), ('Spanish', 'Spain'), ('Swedish', 'Sweden'),
    ('Swiss', 'Switzerland'), ('Thai', 'Thailand'), ('Uruguayan', 'Uruguay'),
    ('Venezuelan', 'Venezuela')
) AS pairs(demonym, home_country);

CREATE VIEW circuit_members AS
SELECT circuit_id, row_number() OVER (ORDER BY circuit_id) AS circuit_key,
       circuit_ref, circuit_name, city, country,
       CASE WHEN country IN ('Argentina', 'Brazil') THEN 'South America'
            WHEN country IN ('Canada', 'Mexico', 'USA') THEN 'North America'
            WHEN country = 'Australia' THEN 'Oceania'
            WHEN country IN ('Morocco', 'South Africa') THEN 'Africa'
            WHEN country IN ('Azerbaijan', 'Bahrain', 'China', 'India', 'Japan', 'Korea',
                             'Malaysia', 'Qatar', 'Saudi Arabia', 'Singapore', 'UAE') THEN 'Asia'
            ELSE 'Europe' END AS continent,
       lat, lng, alt
FROM (SELECT * REPLACE (if(country = 'United States', 'USA', country) AS country)
      FROM circuits
      QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY arrived_at DESC) = 1);

CREATE VIEW driver_members AS
SELECT driver_id, row_number() OVER (ORDER BY driver_id) AS driver_key,
       driver_ref, code, car_number, forename || ' ' || surname AS full_name, dob,
       trim(nationality, ' ') AS nationality, home_country AS nationality_country
FROM (SELECT * FROM drivers
      QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY arrived_at DESC) = 1) d
LEFT JOIN home_countries ON demonym = trim(d.nationality, ' ');

CREATE VIEW team_members AS
SELECT constructor_id, row_number() OVER (ORDER BY constructor_id) AS constructor_key,
       constructor_ref, constructor_name, trim(nationality, ' ') AS nationality
FROM (SELECT * FROM constructors
      QUALIFY row_number() OVER (PARTITION BY constructor_id ORDER BY arrived_at DESC) = 1);

CREATE VIEW large_teams AS
SELECT * FROM team_members
WHERE constructor_name IN ('Vorlanti', 'Quessary', 'Ondravex', 'Tarn Belvic', 'Zephrith');

CREATE VIEW race_members AS
SELECT *, row_number() OVER (ORDER BY season NULLS FIRST, round_no NULLS FIRST, race_id) AS race_key,
       CAST(strftime(race_date, '%Y%m%d') AS INT) AS date_key,
       CAST(floor(season / 10) * 10 AS BIGINT) || 's' AS season_decade,
       max(round_no) OVER (PARTITION BY season) AS rounds_in_season,
       if(round_no = max(round_no) OVER (PARTITION BY season), 1, 0) AS is_season_finale
FROM races;

CREATE VIEW status_wordings AS
SELECT status_text,
       CASE WHEN low = 'finished' THEN 'Finished'
            WHEN low LIKE '+%lap%' THEN 'Finished (lapped)'
            ELSE 'Not finished' END AS coarse_group,
       CASE WHEN status_text = 'Finished' THEN 'Finished'
            WHEN regexp_full_match(status_text, '\+[0-9]+ Laps?') THEN 'Finished (lapped)'
            WHEN cause IS NOT NULL THEN cause
            WHEN contains(low, 'fatal') THEN 'Driver health'
            WHEN regexp_matches(low,
                'engine|gearbox|transmission|clutch|hydraulics|electrical|radiator|suspension|'
                || 'brake|differential|overheating|mechanical|driveshaft|fuel|water|wheel|'
                || 'throttle|steering|technical|electronics|exhaust|oil|pneumatics|power|'
                || 'drivetrain|ignition|chassis|battery|halfshaft|crankshaft|alternator|'
                || 'injection|distributor|turbo|cv joint|axle|magneto|supercharger|ers|cooling|'
                || 'vibrations|spark|launch control|heat shield|undertray|handling|seat|'
                || 'safety belt|tyre|puncture|track rod|stalled|(front|rear|broken) wing'
            ) THEN 'Mechanical / Technical'
            ELSE 'Other' END AS keyword_group,
       CASE WHEN low = 'finished' THEN 'Finished'
            WHEN low LIKE '+% lap%' THEN 'Finished (lapped)'
            WHEN cause IS NOT NULL THEN cause
            WHEN low IN ('retired', 'safety', 'safety concerns') THEN 'Other'
            ELSE 'Mechanical / Technical' END AS presumed_group
FROM (SELECT *, lower(status_text) AS low,
             CASE WHEN low IN ('disqualified', 'excluded', 'underweight') THEN 'Disqualified'
                  WHEN low IN ('did not qualify', 'did not prequalify', '107% rule', 'withdrew',
                               'not restarted', 'not classified')
                      THEN 'Did not start / Not classified'
                  WHEN regexp_matches(low, 'accident|collision|spun off|damage|debris|fire')
                      AND NOT regexp_matches(low, 'heat shield|engine fire')
                      THEN 'Accident / Collision'
                  WHEN regexp_matches(low, 'injur|illness|unwell|physical|eye')
                      THEN 'Driver health' END AS cause
      FROM (SELECT status_text FROM statuses UNION SELECT status_text FROM status_revisions));

CREATE VIEW status_members AS
SELECT status_id, row_number() OVER (ORDER BY status_id) AS status_key, w.*
FROM statuses s JOIN status_wordings w ON w.status_text IS NOT DISTINCT FROM s.status_text;

CREATE VIEW time_texts AS
SELECT spelled, TRY_CAST(
           coalesce(TRY_CAST(nullif(part.minutes, '') AS INT), if(part.minutes = '', 0, NULL))
               * 60000::BIGINT
           + TRY_CAST(part.seconds AS INT) * 1000::BIGINT
           + (CAST(rpad(part.fraction, 4, '0') AS INT) + 5) // 10 AS INT) AS ms
FROM (SELECT spelled,
             regexp_extract(trim(spelled, ' '), '\A(?:([0-9]+):)?([0-9]+)(?:\.([0-9]+))?\z',
                            ['minutes', 'seconds', 'fraction']) AS part
      FROM (SELECT unnest([q1, q2, q3]) AS spelled FROM qualifying
            UNION SELECT fastest_lap_time FROM results
            UNION SELECT fastest_lap_time FROM sprint_results));

CREATE VIEW timed_qualifying AS
SELECT q.*, a.ms AS q1_ms, b.ms AS q2_ms, c.ms AS q3_ms, least(a.ms, b.ms, c.ms) AS best_lap_ms
FROM qualifying q
LEFT JOIN time_texts a ON a.spelled = q.q1
LEFT JOIN time_texts b ON b.spelled = q.q2
LEFT JOIN time_texts c ON c.spelled = q.q3;

CREATE VIEW qualifying_gaps AS
SELECT *, best_lap_ms - pole_ms AS gap_ms,
       TRY_CAST((200000::BIGINT * gap_ms + pole_ms) // nullif(2::BIGINT * pole_ms, 0) * 0.001
                AS DECIMAL(7, 3)) AS gap_pct
FROM (SELECT *, if(race_id IS NULL, NULL, min(best_lap_ms) OVER (PARTITION BY race_id)) AS pole_ms
      FROM timed_qualifying);

CREATE VIEW distinct_laps AS
SELECT DISTINCT * FROM lap_times;

CREATE VIEW distinct_stops AS
SELECT DISTINCT * FROM pit_stops;

CREATE VIEW lowest_teams AS
SELECT race_id, driver_id, min(constructor_id) AS constructor_id FROM results GROUP BY ALL;

CREATE VIEW first_results AS
SELECT * FROM results
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1;

CREATE VIEW notable_results AS
SELECT * FROM (SELECT 'winner' AS role, * FROM results WHERE finish_position = 1
               UNION ALL SELECT 'runner_up', * FROM results WHERE finish_position = 2
               UNION ALL SELECT 'pole', * FROM results WHERE grid = 1
               UNION ALL SELECT 'fastest', * FROM results WHERE fastest_lap_rank = 1)
QUALIFY row_number() OVER (PARTITION BY race_id, role ORDER BY result_id) = 1;

CREATE VIEW dated_races AS
SELECT race_id, race_key, season, circuit_id, race_date, date_key, is_season_finale,
       year(race_date) // 10 * 10 || 's' AS decade
FROM race_members WHERE year(race_date) BETWEEN 1950 AND 2024;

CREATE VIEW star_races AS
SELECT r.*, circuit_key, circuit_name, city, country
FROM dated_races r JOIN circuit_members USING (circuit_id);

CREATE VIEW star_results AS
SELECT e.*, r.* EXCLUDE (race_id), driver_key, full_name, code, constructor_key, constructor_name,
       status_key, status_text, coarse_group, t.ms AS fastest_lap_ms,
       if(finish_position = 1, 1, 0) AS is_win, if(finish_position <= 3, 1, 0) AS is_podium,
       if(coarse_group = 'Not finished', 0, 1) AS is_finished
FROM results e
JOIN star_races r USING (race_id)
JOIN driver_members USING (driver_id)
JOIN team_members USING (constructor_id)
JOIN status_members USING (status_id)
LEFT JOIN time_texts t ON t.spelled = e.fastest_lap_time;

CREATE VIEW star_qualifying AS
SELECT q.*, season, t.nationality
FROM timed_qualifying q
JOIN star_races USING (race_id)
JOIN driver_members USING (driver_id)
JOIN team_members t USING (constructor_id);

CREATE VIEW star_laps AS
SELECT l.*, r.* EXCLUDE (race_id)
FROM distinct_laps l JOIN star_races r USING (race_id) JOIN driver_members USING (driver_id);

CREATE VIEW star_stops AS
SELECT s.*, season, constructor_id, constructor_name, t.nationality
FROM distinct_stops s
JOIN star_races USING (race_id)
JOIN driver_members USING (driver_id)
JOIN lowest_teams USING (race_id, driver_id)
JOIN team_members t USING (constructor_id);

CREATE VIEW star_standings AS
SELECT s.*, season, is_season_finale, full_name, nationality
FROM standings s JOIN dated_races USING (race_id) JOIN driver_members USING (driver_id);

CREATE VIEW driver_states AS
SELECT DISTINCT driver_id, arrived_at, coalesce(code, 'N/A') AS code,
       coalesce(CAST(car_number AS VARCHAR), 'N/A') AS car_number,
       coalesce(trim(nationality, ' '), 'Unknown') AS nationality
FROM drivers;

CREATE VIEW driver_versions AS
SELECT driver_id, CAST(row_number() OVER w AS INT) AS version_no, code, car_number, nationality,
       if(row_number() OVER w = 1, DATE '1900-01-01', arrived_at::DATE) AS effective_date,
       coalesce(lead(arrived_at::DATE) OVER w - 1, DATE '9999-12-31') AS expiration_date,
       if(lead(arrived_at) OVER w IS NULL, 'Current', 'Expired') AS row_status
FROM (SELECT * FROM driver_states
      QUALIFY [code, car_number, nationality] IS DISTINCT FROM
              lag([code, car_number, nationality]) OVER (PARTITION BY driver_id ORDER BY arrived_at))
WINDOW w AS (PARTITION BY driver_id ORDER BY arrived_at);

CREATE VIEW two_loads AS
SELECT * FROM (VALUES (1, TIMESTAMP '2021-07-01', TIMESTAMP '2021-07-01'),
                      (2, TIMESTAMP '2025-04-01', TIMESTAMP 'infinity')
) AS loads(load_no, load_time, sees_before);

CREATE VIEW three_loads AS
SELECT * FROM (VALUES (1, TIMESTAMP '2000-01-01', TIMESTAMP '2000-01-01'),
                      (2, TIMESTAMP '2021-07-01', TIMESTAMP '2021-07-01'),
                      (3, TIMESTAMP '2025-04-01', TIMESTAMP 'infinity')
) AS loads(load_no, load_time, sees_before);

CREATE VIEW first_arrivals AS
SELECT 'driver' AS kind, driver_id AS member_id, min(arrived_at) AS since FROM drivers GROUP BY ALL
UNION ALL
SELECT 'constructor', constructor_id, min(arrived_at) FROM constructors GROUP BY ALL
UNION ALL
SELECT 'circuit', circuit_id, min(arrived_at) FROM circuits GROUP BY ALL;

CREATE VIEW loaded_versions AS
SELECT kind, member_id, load_no, if(earlier IS NULL, 1, 2) AS version_no,
       if(earlier IS NULL, DATE '1900-01-01', load_time::DATE) AS effective_date
FROM (SELECT *, lag(state) OVER (PARTITION BY kind, member_id ORDER BY load_no) AS earlier
      FROM (SELECT kind, member_id, load_no, load_time, arg_max(state, arrived_at) AS state
            FROM (SELECT 'driver' AS kind, driver_id AS member_id, arrived_at,
                         [code, car_number, nationality] AS state
                  FROM driver_states
                  UNION ALL
                  SELECT 'constructor', constructor_id, arrived_at,
                         [constructor_name, coalesce(trim(nationality, ' '), 'Unknown')]
                  FROM constructors)
            JOIN two_loads ON arrived_at < sees_before
            GROUP BY ALL))
WHERE state IS DISTINCT FROM earlier;

CREATE VIEW seen_events AS
SELECT e.* REPLACE (coalesce(e.constructor_id, t.constructor_id) AS constructor_id),
       l.load_no, sees_before
FROM (SELECT 'fact_race_result' AS table_name, race_id, driver_id, constructor_id,
             [1, result_id] AS row_id, NULL::INT AS seq_no, NULL::INT AS time_ms, arrived_at
      FROM results
      UNION ALL
      SELECT 'fact_race_result', race_id, driver_id, constructor_id, [2, result_id], NULL, NULL,
             arrived_at
      FROM sprint_results
      UNION ALL
      SELECT 'fact_qualifying', race_id, driver_id, constructor_id, [qualify_id], NULL, NULL,
             arrived_at
      FROM qualifying
      UNION ALL
      SELECT 'fact_lap_time', race_id, driver_id, NULL, NULL, lap, time_ms, arrived_at
      FROM distinct_laps
      UNION ALL
      SELECT 'fact_pit_stop', race_id, driver_id, NULL, NULL, stop_no, NULL, arrived_at
      FROM distinct_stops
      UNION ALL
      SELECT 'fact_driver_standing', race_id, driver_id, NULL, NULL, NULL, NULL, arrived_at
      FROM standings WHERE driver_id IS NOT NULL
      UNION ALL
      SELECT 'fact_constructor_standing', race_id, NULL, constructor_id, NULL, NULL, NULL, arrived_at
      FROM standings WHERE constructor_id IS NOT NULL) e
JOIN two_loads l ON e.arrived_at < sees_before
LEFT JOIN (SELECT load_no, race_id, driver_id, min(constructor_id) AS constructor_id
           FROM results JOIN two_loads ON arrived_at < sees_before GROUP BY ALL) t
    ON t.load_no = if(seq_no IS NULL, NULL, l.load_no)
        AND t.race_id = e.race_id AND t.driver_id = e.driver_id;

CREATE VIEW linked_events AS
SELECT e.*, r.race_id AS linked_race_id, r.race_date,
       coalesce(c.since < sees_before, false) AS has_circuit,
       (SELECT max([member_id, version_no]) FROM loaded_versions v
        WHERE v.kind = 'driver' AND v.member_id = e.driver_id AND v.load_no <= e.load_no
            AND v.effective_date <= r.race_date) AS driver,
       (SELECT max([member_id, version_no]) FROM loaded_versions v
        WHERE v.kind = 'constructor' AND v.member_id = e.constructor_id AND v.load_no <= e.load_no
            AND v.effective_date <= r.race_date) AS team
FROM seen_events e
LEFT JOIN races r ON r.race_id = e.race_id AND r.arrived_at < sees_before
LEFT JOIN first_arrivals c ON c.kind = 'circuit' AND c.member_id = r.circuit_id;

CREATE VIEW offered_facts AS
SELECT *, table_name <> 'fact_constructor_standing' AS needs_driver,
       table_name <> 'fact_driver_standing' AS needs_team,
       if(row_id IS NULL, [[linked_race_id, seq_no], if(needs_driver, driver, team)], [row_id])
           AS grain
FROM linked_events;

CREATE VIEW history_facts AS
SELECT * FROM offered_facts
QUALIFY load_no = min(load_no) OVER (PARTITION BY table_name, grain);

CREATE VIEW judged_facts AS
WITH known AS (
    SELECT load_no, kind, member_id FROM first_arrivals JOIN two_loads ON since < sees_before
), candidates AS (
    SELECT 'fact_result' AS table_name, race_id, driver_id, constructor_id, arrived_at,
           ['circuit', 'driver', 'constructor'] AS needs,
           coalesce(status_id IN (SELECT status_id FROM statuses), false) AS has_status,
           position_order IS NULL OR points IS NULL OR laps IS NULL AS lacks_value,
           NULL::BIGINT AS row_id, NULL::BIGINT AS member,
           {'session': session, 'finish_position': finish_position, 'points': points} AS result
    FROM (SELECT 1 AS session, * FROM results
          UNION ALL BY NAME SELECT 2 AS session, * FROM sprint_results)
    UNION ALL
    SELECT 'fact_qualifying', race_id, driver_id, constructor_id, arrived_at,
           ['circuit', 'driver', 'constructor'], true, quali_position IS NULL, qualify_id,
           driver_id, NULL
    FROM qualifying
    UNION ALL
    SELECT 'fact_lap_time', race_id, driver_id, NULL, arrived_at, ['circuit', 'driver'], true,
           time_ms IS NULL, NULL, NULL, NULL
    FROM distinct_laps
    UNION ALL
    SELECT 'fact_pit_stop', race_id, driver_id, NULL, arrived_at, ['circuit', 'driver'], true,
           lap IS NULL, NULL, NULL, NULL
    FROM distinct_stops
    UNION ALL
    SELECT 'fact_' || kind || '_standing', race_id, driver_id, constructor_id, arrived_at, [kind],
           true, points IS NULL OR standing_position IS NULL OR wins IS NULL, standing_id, id, NULL
    FROM (SELECT *, unnest(['driver', 'constructor']) AS kind,
                 unnest([driver_id, constructor_id]) AS id
          FROM standings)
    WHERE id IS NOT NULL
), checked AS (
    SELECT table_name, l.load_no, e.race_id, member, row_id, driver_id, season, result,
           CASE WHEN race_date IS NULL OR NOT has_status
                    OR NOT list_has_all([c.kind, d.kind, t.kind], needs) THEN 'bad_key'
                WHEN lacks_value THEN 'null_value' END AS own_fault
    FROM candidates e
    JOIN two_loads l ON e.arrived_at < sees_before
    LEFT JOIN races r ON r.race_id = e.race_id AND r.arrived_at < sees_before
    LEFT JOIN known c ON c.load_no = l.load_no AND c.kind = 'circuit' AND c.member_id = circuit_id
    LEFT JOIN known d ON d.load_no = l.load_no AND d.kind = 'driver' AND d.member_id = driver_id
    LEFT JOIN known t
        ON t.load_no = l.load_no AND t.kind = 'constructor' AND t.member_id = constructor_id
)
SELECT table_name, load_no, driver_id, season, result.*,
       coalesce(own_fault, if(row_id > min(row_id) OVER (
           PARTITION BY table_name, load_no, own_fault, race_id, member
       ), 'repeated', 'clean')) AS fault
FROM checked;

CREATE VIEW split_lines AS
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                          lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
       END AS fields
FROM csv_lines WHERE line_no <> 1;

CREATE VIEW parsed_lines AS
SELECT *, list_transform(fields, lambda f: nullif(trim(f, ' '), '\N')) AS texts,
       list_transform(texts, lambda t:
           TRY_CAST(if(regexp_full_match(t, '[+-]?[0-9]+'), t, NULL) AS BIGINT)) AS ids,
       list_transform(ids, lambda n: TRY_CAST(n AS INT)) AS ints,
       list_transform(texts, lambda t:
           if(regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?'), t, NULL)) AS numerals,
       list_transform(texts, lambda t: TRY_CAST(
           if(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t >= '0001', t, NULL) AS DATE
       )) AS dates
FROM split_lines;

CREATE VIEW delivered_files AS
SELECT * FROM (VALUES
    ('seasons.csv', 2), ('circuits.csv', 9), ('statuses.csv', 2), ('constructors.csv', 5),
    ('drivers.csv', 9), ('races.csv', 18), ('results.csv', 18), ('sprint_results.csv', 16),
    ('qualifying.csv', 9), ('lap_times.csv', 6), ('pit_stops.csv', 7), ('driver_standings.csv', 7),
    ('constructor_standings.csv', 7), ('constructor_results.csv', 5)
) AS files(file_name, width);

CREATE VIEW judged_lines AS
SELECT *, CASE WHEN len(fields) IS DISTINCT FROM width THEN 'broken'
               WHEN list_count(line_key) < len(line_key) THEN 'null_key'
               WHEN line_no > min(line_no) OVER (PARTITION BY file_name, len(fields), line_key)
                   THEN 'repeated_key'
               ELSE 'loaded' END AS outcome
FROM (SELECT *, CASE WHEN file_name = 'seasons.csv' THEN [ints[1]]
                     WHEN file_name IN ('lap_times.csv', 'pit_stops.csv')
                         THEN [ids[1], ids[2], ints[3]]
                     ELSE [ids[1]] END AS line_key
      FROM parsed_lines JOIN delivered_files USING (file_name));

CREATE VIEW loaded_lines AS
SELECT * FROM judged_lines WHERE outcome = 'loaded';

CREATE VIEW line_references AS
WITH foreign_keys(file_name, field_no, parent) AS (
    VALUES ('races.csv', [2, 4], ['seasons', 'circuits']),
           ('results.csv', [2, 3, 4, 18], ['races', 'drivers', 'constructors', 'statuses']),
           ('sprint_results.csv', [2, 3, 4, 16], ['races', 'drivers', 'constructors', 'statuses']),
           ('qualifying.csv', [2, 3, 4], ['races', 'drivers', 'constructors']),
           ('lap_times.csv', [1, 2], ['races', 'drivers']),
           ('pit_stops.csv', [1, 2], ['races', 'drivers']),
           ('driver_standings.csv', [2, 3], ['races', 'drivers']),
           ('constructor_standings.csv', [2, 3], ['races', 'constructors']),
           ('constructor_results.csv', [2, 3], ['races', 'constructors'])
)
SELECT file_name, line_no, parent || '.csv' AS parent_file,
       if(parent = 'seasons', ints[field_no], ids[field_no]) AS id
FROM loaded_lines
JOIN (SELECT file_name, unnest(field_no) AS field_no, unnest(parent) AS parent
      FROM foreign_keys) USING (file_name);

CREATE VIEW orphaned_lines AS
SELECT DISTINCT held.file_name, held.line_no, true AS is_orphan
FROM line_references held ANTI JOIN loaded_lines p ON p.file_name = parent_file AND p.ids[1] = id
WHERE id IS NOT NULL;
