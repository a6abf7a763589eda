"""DataFrame operators over panels: reshaping, profiling, gap filling, features,
scaling, selection, sequences and forecasting."""
