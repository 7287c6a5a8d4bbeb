"""Longitudinal patient follow-up: visits, vital status and first events."""
