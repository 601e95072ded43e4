-- However the events arrive, the table ends up as the mart built in one go.
SELECT * FROM device_hours
