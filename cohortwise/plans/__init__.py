"""Rerunnable end-to-end jobs that validate inputs and write to an output directory."""
