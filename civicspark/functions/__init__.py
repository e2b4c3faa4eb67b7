"""Column functions: text clean-up, safe arithmetic, name cleaning and WKT geometry."""
