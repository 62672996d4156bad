"""Table presets and the composite jobs built from the operators."""
