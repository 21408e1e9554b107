"""Entry points: each job takes ``(spark, tables_dir)``, reads the landed tables and returns one model."""
