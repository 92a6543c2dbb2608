"""Models trained on trip data and evaluated on holdout sets."""
