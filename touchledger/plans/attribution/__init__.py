"""Jobs that attribute payments to ads."""
