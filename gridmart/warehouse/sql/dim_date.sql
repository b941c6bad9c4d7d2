SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, d::DATE AS full_date, day(d)::INT AS day,
       month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
       year(d)::INT AS year, year(d) // 10 * 10 || 's' AS decade, isodow(d)::INT AS day_of_week,
       dayname(d) AS day_name, if(isodow(d) > 5, 1, 0) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '1950-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d
      UNION
      SELECT unnest(generate_series(make_date(year(min(race_date)), 1, 1),
                                    make_date(year(max(race_date)), 12, 31), INTERVAL 1 DAY))
      FROM races)
