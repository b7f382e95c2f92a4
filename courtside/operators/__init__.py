"""DataFrame-in, DataFrame-out operators the jobs are composed of."""
