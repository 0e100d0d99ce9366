"""Customer and contract models: identity resolution, propensity, imputation, segmentation and forecasting."""
