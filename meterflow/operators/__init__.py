"""DataFrame-in, DataFrame-out operators over usage facts and requests."""
