"""Models that predict missing values in the dataset, trained and applied on Spark."""
