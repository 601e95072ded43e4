WITH filled AS (
    UNPIVOT (
        SELECT 'vehicle_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM vehicle_events
        UNION ALL BY NAME
        SELECT 'gps_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM gps_events
        UNION ALL BY NAME
        SELECT 'traffic_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM traffic_events
        UNION ALL BY NAME
        SELECT 'weather_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM weather_events
        UNION ALL BY NAME
        SELECT 'emergency_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM emergency_events
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(data_type) END AS data_type,
    row_count, row_count - filled AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
