"""Structured Streaming jobs that update their outputs incrementally.

Each job takes streaming DataFrames and an output folder, processes the data received since its last
run, and returns the persisted result. No job uses a watermark: sources correct and resend rows a year
later, and this late data must still be processed.
"""
