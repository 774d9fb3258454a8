"""Statistical models of prices and uploads, fitted with Spark."""
