"""DataFrame transformations that process any number of time series at once."""
