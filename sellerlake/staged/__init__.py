"""Repair, route, validate and load the newline-delimited JSON that other teams upload for the warehouse."""
