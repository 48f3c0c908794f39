"""Star schema queries: individual models, and full runs that build, test and publish all models."""
