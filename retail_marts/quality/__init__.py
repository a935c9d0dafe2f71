"""Data quality checks that find issues in the raw data and measure their impact on reports."""
