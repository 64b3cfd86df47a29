"""Statistical and ML models of the market. Training is distributed; only coefficients are collected to the driver."""
