"""Forecasters and fitted models. Fitting runs Spark jobs; only the fitted parameters are collected to the driver."""
