"""Models for default and return risk, call volume forecasting and agent segmentation."""
