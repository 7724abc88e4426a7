"""Product costing: allocation, the cost view and the variance mart."""
