"""Models trained on transactions for scoring, segmentation, imputation and forecasting."""
