"""Reports on when and where rides start."""
