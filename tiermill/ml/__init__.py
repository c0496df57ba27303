"""Models trained with MLlib: linear regression and collaborative filtering."""
