"""Landed files and payloads to typed rows.

Fetching is outside the engine: sources read landed payload tables
(``controller_payloads``, ``floor_polls``, ``weather_payloads``) and landed
file lines (``floor_csv_lines``, ``climate_lines``), in batch or as streams.
"""
