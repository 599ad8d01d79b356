"""Models trained on the data mart. Each predictive model is evaluated on crimes later than its training data."""

# Spark estimators require an iteration limit. This value is effectively unlimited, so only the convergence tolerance
# stops a fit.
UNLIMITED_ITERATIONS = 2**31 - 1
