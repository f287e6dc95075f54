"""Input schemas, file readers and writers, and table storage for jobs."""
