"""The fact table, its dashboard views, and the data marts that join alerts with external indicators."""
