"""Portfolio operators: return panels, weight optimization and stress scenarios."""
