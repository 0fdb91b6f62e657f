"""Data quality checks that profile the feeds and measure the effects of cleaning and matching."""
