"""DataFrame operators that perform no table I/O and support any number of series."""
