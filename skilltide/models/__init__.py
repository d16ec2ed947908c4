"""Models for roles, pay, segmentation, churn, forecasting and title rule discovery."""
