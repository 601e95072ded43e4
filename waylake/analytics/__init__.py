"""Reports on journeys, places, traffic, weather and incidents."""
