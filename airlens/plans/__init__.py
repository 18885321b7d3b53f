"""Named jobs of the study: each takes a SparkSession and the folder of landed tables."""
