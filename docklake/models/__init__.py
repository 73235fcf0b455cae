"""Models for forecasting, station type classification, trip estimation and bike rebalancing."""
