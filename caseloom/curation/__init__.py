"""Tools for curating mapping sheets: applying, auditing and suggesting rules."""
