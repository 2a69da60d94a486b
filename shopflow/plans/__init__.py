"""Jobs: whole-table entry points of ``(spark, data_dir)`` built from the operators."""
