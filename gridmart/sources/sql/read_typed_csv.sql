SELECT line_no, ids[1] AS driver_id, kept[2] AS driver_ref, ints[3] AS car_number, kept[4] AS code,
       kept[5] AS forename, kept[6] AS surname, dates[7] AS dob, kept[8] AS nationality,
       kept[9] AS url
FROM (SELECT *, list_transform(fields, lambda f: if(f IN ('', '\N'), NULL, f)) AS kept
      FROM parsed_lines)
WHERE file_name = 'drivers.csv' AND len(fields) = 9
