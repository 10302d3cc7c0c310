"""Estimators and fitted models. Training runs on Spark; only coefficients are collected."""
