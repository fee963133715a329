"""Models for trends, forecasts, nowcasts, imputation, clustering, waves and reproduction numbers."""
