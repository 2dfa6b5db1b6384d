"""Jobs that transform raw purchases into conversion events and requests."""
