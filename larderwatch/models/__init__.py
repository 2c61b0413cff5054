"""Statistical models of the alerts: regression on indicators, classification, clustering and forecasting."""
