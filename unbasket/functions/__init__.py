"""Row-level functions, implemented as Spark SQL expression builders so that they run in the JVM."""
