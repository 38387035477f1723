"""Jobs over the order tables: each takes (spark, folder) and returns a DataFrame."""
