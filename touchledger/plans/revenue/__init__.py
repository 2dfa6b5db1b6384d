"""Revenue and conversion reports by ad, campaign and channel."""
