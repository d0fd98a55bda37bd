"""Individual billing steps, each run on the full inputs, for tracing how a value was derived."""
