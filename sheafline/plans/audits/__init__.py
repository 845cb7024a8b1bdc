"""Data quality audits of harvest logs."""
