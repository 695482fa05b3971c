"""Test inputs, and plain single-machine versions of what the jobs compute."""
