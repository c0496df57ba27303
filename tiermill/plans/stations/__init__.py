"""Bike-share station data from polled JSON feeds."""
