"""Column functions. All of them compile to built-in Spark expressions; none starts a Python worker."""
