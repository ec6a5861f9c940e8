"""DataFrame-to-DataFrame operators of the dimension load and its checks."""
