"""Generate seeded, valid synthetic source data at any scale for load tests and demos."""
