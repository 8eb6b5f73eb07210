"""Column-level helpers: property typing and coercion, calendars, statistics."""
