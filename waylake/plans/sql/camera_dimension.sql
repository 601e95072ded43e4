SELECT camera_id, latitude, longitude, sightings, first_seen, last_seen FROM cameras
