WITH counted AS (
    SELECT run_no, table_name, count(*) FILTER (fault = 'bad_key') AS bad_key_rows,
           count(*) FILTER (fault = 'null_value') AS null_value_rows,
           count(*) FILTER (fault = 'repeated') AS repeated_rows,
           count(*) FILTER (fault = 'clean') AS clean_rows
    FROM (SELECT run::INT AS run_no, least(run, 2) AS load_no,
                 unnest(['fact_result', 'fact_qualifying', 'fact_lap_time', 'fact_pit_stop',
                         'fact_driver_standing', 'fact_constructor_standing']) AS table_name
          FROM range(1, 4) runs(run))
    LEFT JOIN judged_facts USING (load_no, table_name)
    GROUP BY run_no, table_name
)
SELECT *, if(outcome = 'Refused', lag(clean_rows) OVER (PARTITION BY table_name ORDER BY run_no),
             clean_rows) AS visible_rows
FROM (SELECT *, if(run_no = 2 AND EXISTS (FROM judged_facts WHERE load_no = 2 AND fault <> 'clean'),
                   'Refused', 'Published') AS outcome
      FROM counted)
