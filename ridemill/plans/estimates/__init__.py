"""Fast approximate reports based on sketches and samples."""
