"""Change tracking for records across deliveries and for the registry across releases."""
