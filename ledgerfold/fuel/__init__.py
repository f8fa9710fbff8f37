"""Fuel economy: load fill-ups, track each car's running miles per gallon (MPG), and validate entries."""
