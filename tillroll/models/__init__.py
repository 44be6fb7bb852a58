"""Models trained on sales data: segmentation, risk scoring, categorisation, forecasting and recommendations."""
