SELECT * FROM driver_members
