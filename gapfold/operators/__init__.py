"""DataFrame-to-DataFrame operators that work on any table described by a ``TableSpec``."""
