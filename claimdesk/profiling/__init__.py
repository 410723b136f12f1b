"""Jobs that profile the raw data and audit the records that the load drops or repairs."""
