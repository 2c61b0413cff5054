"""Analyses of published alerts: routes, spikes, incidents, measured levels and substance associations."""
