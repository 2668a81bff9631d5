"""Column expressions: typed conversions, JSON rendering and request handles."""
