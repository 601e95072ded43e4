"""Data quality audits for exports, topics, feeds, sensors and the weather archive."""
