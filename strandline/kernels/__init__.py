"""Arrow batch kernels for computations that Spark SQL cannot express. Joins and grouping are done in Spark."""
