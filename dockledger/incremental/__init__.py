"""Tables that are updated incrementally by batch or streaming jobs.

Each exposes ``apply(load_id, ...)`` and ``read()``. The persisted table is the only state, so
late-arriving rows are always included. Loads are idempotent: replaying a load id changes nothing.
"""
