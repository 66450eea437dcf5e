"""Table definitions, validation rules and status values. Nothing here requires a SparkSession."""
