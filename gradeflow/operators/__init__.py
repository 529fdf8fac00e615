"""DataFrame operators: features, profiling, models, splits and metrics."""
