"""Revenue reports and validation of the underlying charges."""
