"""Failed login analysis: warnings, attack detection and related attacker activity."""
