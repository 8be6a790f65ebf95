"""Ready jobs taking ``(spark, tables_folder)``, each with representative
parameters, and DuckDB SQL statements of their results."""
