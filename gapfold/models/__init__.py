"""MLlib estimators and the leakage-free cross-validation jobs built on them."""
