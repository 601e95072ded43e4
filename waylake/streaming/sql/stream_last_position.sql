SELECT device_id, event_id, event_time, latitude, longitude, speed, direction FROM fixes
QUALIFY event_time = max(event_time) OVER (PARTITION BY device_id)
