"""DataFrame operators: scan pipeline stages and their shared skew-resistant utilities."""
