"""Reports on the market data feed."""
