"""Jobs for the road accident dataset: accidents, places, vehicles and persons."""
