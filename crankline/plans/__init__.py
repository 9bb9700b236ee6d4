"""DataFrame-to-DataFrame transformations for fleet data. None of them writes to a table."""
