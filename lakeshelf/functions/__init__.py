"""Column expressions: JSON paths, epoch days, array lambdas, email SQL functions, CSV lines, Z-values."""
