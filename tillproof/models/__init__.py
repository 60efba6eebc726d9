"""Statistical models that extend the audits beyond what fixed rules can find."""
