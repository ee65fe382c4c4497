"""Column-expression helpers; every function returns a pyspark Column."""
