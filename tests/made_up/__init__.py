"""Synthetic test data. All exchanges, parties and messages are fictional; corruption is simulated."""
