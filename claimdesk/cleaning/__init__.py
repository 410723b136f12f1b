"""Jobs that clean data the load would drop or leave null. The star schema itself is built from uncleaned data."""
