"""Reports on unit sales missed due to stock-outs."""
