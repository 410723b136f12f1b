"""Domain constants and conventions shared by all jobs."""

# Timestamps are stored as instants. Days, hours and years are derived in the network's local time zone.
NETWORK_TIMEZONE = "Europe/Paris"

# String and numeric sentinels for the default station, which means "lost on board" or "not recorded".
UNKNOWN_STATION = "NOT_A_STATION"
MISSING_NUMBER = -999

# The feeds have no ids. These columns are the closest thing to a natural key.
LOSS_KEY = ("date_and_time", "station_id", "property_nature")
OBJECT_KEY = (*LOSS_KEY, "property_type")
READING_KEY = ("reading_date", "county_code")

TEMPERATURE_COLUMNS = ("min_temperature", "max_temperature", "avg_temperature")
