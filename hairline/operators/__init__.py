"""DataFrame transformations. These do not write any output tables or files."""
