"""Models for device readings and sales history, trained and scored on Spark."""
