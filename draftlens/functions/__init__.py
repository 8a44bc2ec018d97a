"""Column expressions. Apart from the `json_edits` UDFs, all use Spark built-in functions and run in the JVM."""
