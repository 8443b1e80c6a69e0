"""Read-only audits and analytical reports."""
