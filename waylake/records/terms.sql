-- The cleaned views that the SQL definitions of the jobs build on. A position's `unit` is its vector
-- on the unit sphere; two positions are 12742 * asin(list_distance(a, b) / 2) km apart.
WITH history AS (
    SELECT *,
        CASE WHEN regexp_full_match(span_begin, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN try_cast(rtrim(span_begin, 'Z') AS TIMESTAMP) END AS begin_utc,
        CASE WHEN regexp_full_match(span_end, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
            THEN try_cast(rtrim(span_end, 'Z') AS TIMESTAMP) END AS end_utc,
        (epoch_us(end_utc) - epoch_us(begin_utc)) / 1e6 AS seconds,
        coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
            AND isfinite(latitude + longitude), false) AS on_globe,
        len([t FOR t IN triples IF NOT regexp_full_match(
            t || ',', '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?,){3}')]) = 0 AS is_triples,
        [{'lat': try_cast(split_part(t, ',', 2) AS DOUBLE),
          'lon': try_cast(split_part(t, ',', 1) AS DOUBLE)} FOR t IN triples] AS points
    FROM (SELECT *, regexp_extract_all(path_coordinates, '\S+') AS triples FROM location_history)
), paths AS (
    SELECT * FROM history
    WHERE longitude IS NULL AND is_triples AND len(points) > 0
        AND len([p FOR p IN points IF abs(p.lat) > 90 OR abs(p.lon) > 180]) = 0
), path_points AS (
    SELECT *, floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon,
        [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
         sin(radians(lat))] AS unit
    FROM (SELECT history_id, generate_subscripts(points, 1) - 1 AS point_no,
                 unnest(points, recursive := true) FROM paths)
), path_lengths AS (
    SELECT history_id, sum(12742 * asin(least(1, list_distance(unit, before) / 2))) AS km
    FROM (SELECT *, lag(unit, 1, unit) OVER (PARTITION BY history_id ORDER BY point_no) AS before
          FROM path_points)
    GROUP BY history_id
), named_stays AS (
    SELECT * FROM history WHERE device_id IS NOT NULL AND on_globe AND seconds > 0
    QUALIFY history_id = max(history_id) OVER (PARTITION BY device_id, begin_utc)
        AND place_name IS NOT NULL AND address IS NOT NULL
), built_track AS (
    WITH opened AS (
        SELECT *, CASE WHEN longitude IS NULL THEN len(points) ELSE 1 END AS parts,
            CASE WHEN history_id = min(history_id) OVER (PARTITION BY file_id)
                THEN epoch_us(begin_utc::DATE + TIME '14:30:00') + microsecond(begin_utc) % 1000000
                ELSE epoch_us(begin_utc) END::HUGEINT AS begin_us
        FROM history
    ), cut AS (
        -- A boundary is the exact fraction tick / per_second of a second since 1970.
        SELECT *, parts * 1000000 AS per_second,
            [begin_us * parts + (epoch_us(end_utc) - begin_us) * (point_no + side)
             FOR side IN [0, 1]] AS ticks
        FROM (SELECT *, unnest(range(parts))::INT AS point_no FROM opened
              WHERE seconds IS NOT NULL AND (longitude IS NOT NULL OR is_triples))
    ), timed AS (
        SELECT *, [make_timestamp(1000000 * (tick // per_second
            + (2 * (tick % per_second) + (tick // per_second) % 2 > per_second)::INT)::BIGINT)
            FOR tick IN ticks] AS span
        FROM cut
    )
    SELECT history_id, point_no, file_id, device_id, activity,
        span[1] AS begin_utc, span[2] AS end_utc,
        timezone('America/New_York', timezone('UTC', span[1])) AS begin_local,
        timezone('America/New_York', timezone('UTC', span[2])) AS end_local,
        coalesce(timed.longitude, round_even(points[point_no + 1].lon, 6)) AS longitude,
        CASE WHEN timed.longitude IS NULL THEN round_even(points[point_no + 1].lat, 6)
            ELSE timed.latitude END AS latitude
    FROM timed
), timed_points AS (
    SELECT *, try_cast(span_end[:19] AS TIMESTAMP) AS event_time,
        timezone('UTC', try_cast(span_begin AS TIMESTAMPTZ)) AS begin_utc,
        timezone('UTC', try_cast(span_end AS TIMESTAMPTZ)) AS end_utc
    FROM track_points
    WHERE regexp_full_match(span_begin || '/' || span_end || '/',
            '(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-](0\d|1[0-8]):[0-5]\d/){2}')
        AND begin_utc IS NOT NULL AND end_utc IS NOT NULL
), usable_points AS (
    SELECT *, floor(latitude * 10)::INT AS cell_lat, floor(longitude * 10)::INT AS cell_lon
    FROM timed_points WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
        AND isfinite(latitude + longitude)
), point_ids AS (
    SELECT point_id, namespace, regexp_replace(
        md5(concat_ws('|', 'point', point_id, end_utc, coalesce(device_id, ''))),
        '(.{8})(.{4}).(.{3}).(.{3})(.{11}).', '\1-\2-3\3-a\4-\5') || last_digit AS id
    FROM usable_points, (VALUES ('vehicle', 0), ('gps', 1), ('traffic', 2), ('weather', 3),
        ('emergency', 4), ('incident', 5)) names(namespace, last_digit)
), journey_points AS (
    SELECT *, [cos(radians(latitude)) * cos(radians(longitude)),
               cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS unit
    FROM usable_points WHERE device_id IS NOT NULL AND end_utc >= begin_utc
    QUALIFY point_id = min(point_id) OVER (PARTITION BY device_id, begin_utc, end_utc)
), messages AS (
    WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
    objects AS (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
        FROM texts
    )
    SELECT *, doc ->> '$.id' AS event_id, doc ->> '$.deviceId' AS device_id,
        CASE WHEN regexp_full_match(doc ->> '$.timestamp', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(doc ->> '$.timestamp' AS TIMESTAMP) END AS event_time,
        doc ->> '$.location' AS lat_lon,
        (doc -> '$.location')::VARCHAR AS location_json,
        CASE WHEN json_type(doc, '$.year') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.year' AS INT) END AS model_year,
        map_from_entries([(name, (doc ->> name)::DOUBLE) FOR name IN list_distinct(json_keys(doc))
            IF json_type(doc, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) AS numbers
    FROM objects
), declared_fields AS (
    SELECT topic, ['id', 'deviceId', 'timestamp'] || other_names || number_names AS names, number_names
    FROM (VALUES
        ('vehicle_data', ['location', 'direction', 'make', 'model', 'fuelType'], ['speed', 'year']),
        ('gps_data', ['direction', 'vehicleType'], ['speed']),
        ('traffic_data', ['cameraId', 'location', 'snapshot'], []),
        ('weather_data', ['location', 'weatherType'],
         ['temperature', 'precipitation', 'windSpeed', 'windDirection', 'humidity', 'airQualityIndex']),
        ('emergency_data', ['incidentId', 'type', 'location', 'status', 'description'], [])
    ) topics(topic, other_names, number_names)
), places AS (
    WITH texts AS (
        SELECT lat_lon FROM vehicle_events UNION SELECT lat_lon FROM traffic_events
        UNION SELECT lat_lon FROM weather_events UNION SELECT lat_lon FROM emergency_events
        UNION SELECT location_json FROM messages
    ), pairs AS (
        SELECT lat_lon, try_cast((doc -> 0)::VARCHAR AS DOUBLE) AS latitude,
            try_cast((doc -> 1)::VARCHAR AS DOUBLE) AS longitude
        FROM (SELECT lat_lon, CASE WHEN json_valid(lat_lon) THEN lat_lon END AS doc FROM texts)
        WHERE json_array_length(doc) = 2
    )
    SELECT *, [cos(radians(latitude)) * cos(radians(longitude)),
               cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS unit
    FROM pairs WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
        AND isfinite(latitude + longitude)
), instants AS (
    -- A wall clock is four or five hours behind UTC, or both in the repeated autumn hour. One that
    -- is skipped in spring counts as five.
    SELECT event_time, coalesce(possible[1], event_time + INTERVAL 5 HOUR) AS earlier_utc,
        possible[2] AS later_utc
    FROM (
        SELECT event_time, [utc FOR utc IN [event_time + INTERVAL 4 HOUR, event_time + INTERVAL 5 HOUR]
            IF timezone('America/New_York', timezone('UTC', utc)) = event_time] AS possible
        FROM (SELECT event_time FROM weather_events UNION SELECT event_time FROM messages)
    )
), timed_messages AS (
    SELECT *, if(later_utc <= broker_time, later_utc, earlier_utc) AS event_utc
    FROM messages JOIN instants USING (event_time)
), vehicle AS (
    -- A range alone could be answered from Parquet statistics, which leave NaN out.
    SELECT DISTINCT *, isfinite(speed) AND speed BETWEEN 0 AND 250 AS plausible
    FROM vehicle_events WHERE event_id IS NOT NULL
), gps AS (
    SELECT DISTINCT *, isfinite(speed) AND speed BETWEEN 0 AND 250 AS plausible
    FROM gps_events WHERE event_id IS NOT NULL
), traffic AS (SELECT DISTINCT * FROM traffic_events WHERE event_id IS NOT NULL
), weather AS (SELECT DISTINCT * FROM weather_events WHERE event_id IS NOT NULL
), emergency AS (SELECT DISTINCT * FROM emergency_events WHERE event_id IS NOT NULL
), landed AS (
    SELECT 'vehicle' AS feed, event_id, device_id, event_time FROM vehicle_events
    UNION ALL SELECT 'gps', event_id, device_id, event_time FROM gps_events
    UNION ALL SELECT 'traffic', event_id, device_id, event_time FROM traffic_events
    UNION ALL SELECT 'weather', event_id, device_id, event_time FROM weather_events
    UNION ALL SELECT 'emergency', event_id, device_id, event_time FROM emergency_events
), fixes AS (
    SELECT * FROM vehicle JOIN places USING (lat_lon)
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_id = min(event_id) OVER (PARTITION BY device_id, event_time)
), device_hours AS (
    WITH stacked AS (
        SELECT 'vehicle' AS feed, * FROM vehicle
        UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM traffic
        UNION ALL BY NAME SELECT * FROM weather
        UNION ALL BY NAME SELECT * FROM emergency
    )
    SELECT device_id, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (feed = 'vehicle') AS points,
        min(speed) FILTER (isfinite(speed)) AS min_speed,
        avg(speed) FILTER (isfinite(speed)) AS avg_speed,
        max(speed) FILTER (isfinite(speed)) AS max_speed,
        avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
        avg(precipitation) FILTER (isfinite(precipitation)) AS avg_precipitation,
        avg(air_quality_index) FILTER (isfinite(air_quality_index)) AS avg_air_quality,
        count(*) FILTER (feed = 'traffic') AS camera_events,
        count(DISTINCT incident_id) FILTER (incident_type <> 'None') AS incidents
    FROM stacked WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), cameras AS (
    WITH cells AS (
        SELECT camera_id, floor(latitude * 1000) AS cell_lat, floor(longitude * 1000) AS cell_lon,
            avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude, count(*) AS seen,
            min(event_time) AS first_time, max(event_time) AS last_time
        FROM traffic JOIN places USING (lat_lon)
        WHERE camera_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    )
    SELECT camera_id, mean_latitude AS latitude, mean_longitude AS longitude,
        (sum(seen) OVER camera)::BIGINT AS sightings,
        min(first_time) OVER camera AS first_seen, max(last_time) OVER camera AS last_seen
    FROM cells WINDOW camera AS (PARTITION BY camera_id)
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY seen DESC, cell_lat, cell_lon) = 1
), reports AS (
    SELECT * FROM emergency
    WHERE incident_id IS NOT NULL AND event_time IS NOT NULL AND incident_type <> 'None'
), incidents AS (
    SELECT * FROM reports JOIN places USING (lat_lon)
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY event_time, event_id) = 1
)
