"""Jobs that validate raw API responses and load them into the warehouse."""
