"""Machine learning models trained on plays and audio features."""
