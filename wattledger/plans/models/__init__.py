"""Models trained on contracts to impute missing values and predict future outcomes."""
