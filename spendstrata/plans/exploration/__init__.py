"""Exploratory analysis of the features before modelling."""
