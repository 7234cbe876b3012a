"""Forecasting and statistical models, fitted and applied across all symbols."""
