"""End-to-end batch plans: range lookups and hourly reports."""
