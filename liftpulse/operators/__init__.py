"""Pure DataFrame operators of the telemetry engine."""
