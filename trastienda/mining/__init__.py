"""Data mining: entity resolution, near-duplicate detection, market basket analysis and sketches."""
