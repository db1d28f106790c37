"""Spark SQL expression builders for `where`, `selectExpr` and SQL function bodies."""
