"""Column expressions for timestamps, coordinates, paths, JSON strings, measurements and IDs."""
