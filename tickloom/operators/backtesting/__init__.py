"""Trading strategies, signal execution rules and performance metrics."""
