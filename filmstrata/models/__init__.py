"""Models that impute missing values in the catalogue and summarise it, trained with Spark ML."""
