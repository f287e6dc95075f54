"""Model training: pooled models use MLlib, and small per-series models are fitted inside Spark tasks."""
