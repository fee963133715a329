"""Analytical reports for warehouse users: rollups, curves, rankings, incidence and geography."""
