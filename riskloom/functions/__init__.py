"""Column expressions that use only built-in Spark SQL functions and run entirely in the JVM."""
