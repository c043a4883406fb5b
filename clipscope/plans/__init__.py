"""Jobs over a folder of tables: each reads its inputs and returns a DataFrame."""
