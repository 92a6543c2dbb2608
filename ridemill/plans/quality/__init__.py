"""Data quality audits that report issues in the raw files and how the loads handle them."""
