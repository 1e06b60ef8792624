"""Reports, audits and request checks, each a DataFrame plan."""
