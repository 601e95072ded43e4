SELECT * FROM device_hours
