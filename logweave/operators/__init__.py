"""Analytics jobs as DataFrame -> DataFrame functions."""
