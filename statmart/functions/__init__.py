"""Column expressions composed only of Spark built-ins, so they run entirely in the JVM."""
