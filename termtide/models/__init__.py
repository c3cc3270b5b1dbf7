"""Models trained on the current corpus. Each can be saved and applied to new texts."""
