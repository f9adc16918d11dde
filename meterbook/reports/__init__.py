"""Read-only audits and reports over the billing tables."""
