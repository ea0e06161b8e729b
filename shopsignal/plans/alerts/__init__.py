"""Combined login and order detectors: one text output and one state snapshot for streaming jobs."""
