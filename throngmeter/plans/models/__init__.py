"""Statistical and machine learning models: sketches, sampling, trends, forecasting, clustering and risk estimation."""
