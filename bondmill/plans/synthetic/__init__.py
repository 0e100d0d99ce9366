"""Random samples of the portfolio, and synthetic data for demos, development and load tests."""
