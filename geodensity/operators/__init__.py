"""DataFrame-to-DataFrame operators that the analyses are built from."""
