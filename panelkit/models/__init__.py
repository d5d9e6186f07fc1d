"""Model fitting, forecasting and data repair for the published time series."""
