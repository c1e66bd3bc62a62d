"""Query plans of the product, travel and chart jobs, as DataFrame transforms."""
