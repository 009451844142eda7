"""Models trained on historical delivery. Feature extraction, fitting and scoring run on Spark."""
