"""JSON order documents: validation, totals and reports."""
