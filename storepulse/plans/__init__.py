"""Ready-made queries taking ``(spark, data_dir)``, each beside the SQL that states its result."""
