"""Customer analytics: segmentation, purchase frequency and spend."""
