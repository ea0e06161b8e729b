"""Order analytics: payment timeouts, payment latency and reconciliation."""
