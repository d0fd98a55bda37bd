"""Rate card updates, validation and name matching."""
