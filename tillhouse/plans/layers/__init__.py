"""Full builds of the warehouse layers, and the final report."""
