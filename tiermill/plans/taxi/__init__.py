"""Jobs for taxi trips and their pickup and drop-off zones."""
