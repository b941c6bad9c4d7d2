SELECT n.driver_id, if(o.driver_id IS NULL, 'new', 'changed') AS change_type,
       list_filter([
           if(n.driver_ref IS DISTINCT FROM o.driver_ref, 'driver_ref', NULL),
           if(n.car_number IS DISTINCT FROM o.car_number, 'car_number', NULL),
           if(n.code IS DISTINCT FROM o.code, 'code', NULL),
           if(n.forename IS DISTINCT FROM o.forename, 'forename', NULL),
           if(n.surname IS DISTINCT FROM o.surname, 'surname', NULL),
           if(n.dob IS DISTINCT FROM o.dob, 'dob', NULL),
           if(n.nationality IS DISTINCT FROM o.nationality, 'nationality', NULL)
       ], lambda name: name IS NOT NULL AND o.driver_id IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT ON (driver_id) * FROM drivers ORDER BY driver_id, arrived_at DESC) n
LEFT JOIN (SELECT DISTINCT ON (driver_id) * FROM drivers WHERE arrived_at < '2021-07-01'
           ORDER BY driver_id, arrived_at DESC) o ON o.driver_id = n.driver_id
WHERE change_type = 'new' OR len(changed_columns) > 0
