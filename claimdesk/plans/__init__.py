"""The star schema: two dimensions, two fact tables and the load that builds them."""
