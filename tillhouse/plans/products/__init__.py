"""Product and category sales, pricing and inventory reports."""
