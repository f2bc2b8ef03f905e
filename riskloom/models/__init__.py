"""Training, tuning, export and scoring for the four model families."""
