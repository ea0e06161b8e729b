"""Column expressions shared by the jobs. All use Spark SQL built-ins, with no Python UDFs."""
