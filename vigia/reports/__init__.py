"""Fraud reports by location, time and customer that supplement the five published datasets."""
