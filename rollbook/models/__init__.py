"""Models trained on the voter roll."""
