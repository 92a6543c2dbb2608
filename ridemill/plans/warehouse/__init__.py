"""Jobs that build the warehouse and handle late-arriving, malformed or resent files."""
