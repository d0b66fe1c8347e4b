"""Training, persistence and scoring of sentiment models."""
