"""Data quality checks that find issues in the feed, lake and warehouse and measure their impact on totals."""
