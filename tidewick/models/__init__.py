"""Training, persistence and scoring for return and direction models."""
