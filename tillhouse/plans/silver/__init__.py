"""Silver layer: conformed tables with one clean, typed row per business key, and analyst-facing views."""
